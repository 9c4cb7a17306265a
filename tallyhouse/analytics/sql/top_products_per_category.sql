-- The top five revenue ranks of each category and year.
SELECT *, rank() OVER (PARTITION BY order_year, category ORDER BY total_revenue DESC) AS category_rank
FROM (
    SELECT year(order_date)::INT AS order_year, category, product_key, product_name,
        sum(sales_amount)::BIGINT AS total_revenue
    FROM described_sales WHERE COLUMNS(['order_date', 'product_key', 'sales_amount']) IS NOT NULL GROUP BY ALL
)
QUALIFY category_rank <= 5
