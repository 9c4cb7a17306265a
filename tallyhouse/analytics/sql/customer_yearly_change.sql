-- Each customer's years against the year before.
WITH years AS (
    SELECT customer_key, year(order_date)::INT AS order_year, sum(sales_amount)::BIGINT AS total_sales
    FROM fact_sales WHERE COLUMNS(['order_date', 'customer_key', 'sales_amount']) IS NOT NULL GROUP BY ALL
)
SELECT y.*, p.total_sales AS previous_sales, y.total_sales - p.total_sales AS sales_change,
    if(previous_sales > 0, sales_change / previous_sales, NULL) AS growth_rate
FROM years y LEFT JOIN years p ON p.customer_key = y.customer_key AND p.order_year = y.order_year - 1
