-- Totals before and after the merge, for the months in which it removes or adds a line.
WITH moved AS (
    SELECT sls_order_dt FROM silver_sales SEMI JOIN arriving_lines USING (sls_ord_num)
    UNION SELECT sls_order_dt FROM arriving_lines
), sides AS (
    SELECT *, false AS merged FROM silver_sales UNION ALL SELECT *, true FROM silver_sales_order_merge
)
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
    count(*) FILTER (NOT merged) AS lines_before, count(*) FILTER (merged) AS lines_after,
    coalesce(sum(sls_sales) FILTER (NOT merged), 0)::BIGINT AS sales_before,
    coalesce(sum(sls_sales) FILTER (merged), 0)::BIGINT AS sales_after,
    count(DISTINCT sls_cust_id) FILTER (NOT merged) AS customers_before,
    count(DISTINCT sls_cust_id) FILTER (merged) AS customers_after
FROM sides WHERE date_trunc('month', sls_order_dt) IN (SELECT date_trunc('month', sls_order_dt) FROM moved)
GROUP BY ALL
