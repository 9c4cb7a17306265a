-- From delivered to reported lines and sales.
SELECT step_number, step, line_count::BIGINT AS line_count, coalesce(total_sales, 0)::BIGINT AS total_sales
FROM (
    SELECT 1, 'delivered', count(*), sum(sls_sales) FROM crm_sales_details
    UNION ALL SELECT 2, 'cleaning', 0, sum(coalesce(amount, 0) - coalesce(sls_sales, 0)) FROM repaired_lines
    UNION ALL SELECT 3, 'unpublished', 0, 0
    UNION ALL SELECT 4, 'repeated_keys', coalesce(sum(side), 0), sum(side * sales_amount)
    FROM (SELECT 1 AS side, sales_amount FROM fact_sales UNION ALL SELECT -1, sls_sales FROM silver_sales)
    UNION ALL SELECT 5, 'undated', -count(*), -sum(sales_amount) FROM fact_sales WHERE order_date IS NULL
    UNION ALL SELECT 6, 'reported', count(order_date), (SELECT sum(total_sales) FROM report_customers) FROM fact_sales
) AS steps (step_number, step, line_count, total_sales)
