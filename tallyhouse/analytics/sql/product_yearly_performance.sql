-- Each product's years against its mean year and the year before.
WITH years AS (
    SELECT product_key, product_name, year(order_date)::INT AS order_year, sum(sales_amount)::BIGINT AS current_sales
    FROM described_sales WHERE COLUMNS(['order_date', 'product_key', 'sales_amount']) IS NOT NULL GROUP BY ALL
), means AS (
    SELECT *, avg(current_sales) OVER (PARTITION BY product_key) AS avg_sales FROM years
)
SELECT y.*, ['below', 'equal', 'above'][sign(y.current_sales - avg_sales) + 2] AS versus_average,
    p.current_sales AS previous_sales, y.current_sales - p.current_sales AS sales_change,
    ['decrease', 'no change', 'increase'][sign(sales_change) + 2] AS trend
FROM means y LEFT JOIN years p ON p.product_key = y.product_key AND p.order_year = y.order_year - 1
