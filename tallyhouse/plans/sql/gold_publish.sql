-- Rows, keys and sales of each gold table.
SELECT table_name, row_count, customer_keys, product_keys, total_sales::BIGINT AS total_sales
FROM (
    SELECT 'fact_sales', count(*), count(DISTINCT customer_key), count(DISTINCT product_key), sum(sales_amount)
    FROM fact_sales
    UNION ALL SELECT 'dim_customers', count(*), count(DISTINCT customer_key), NULL, NULL FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*), NULL, count(DISTINCT product_key), NULL FROM dim_products
    UNION ALL SELECT 'report_customers', count(*), count(customer_key), NULL, sum(total_sales) FROM report_customers
    UNION ALL SELECT 'report_products', count(*), NULL, count(product_key), sum(total_sales) FROM report_products
) AS measured (table_name, row_count, customer_keys, product_keys, total_sales)
