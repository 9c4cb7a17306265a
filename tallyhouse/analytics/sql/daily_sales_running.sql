-- Daily sales per country, with running and moving totals.
WITH days AS (
    SELECT country, order_date, sum(coalesce(sales_amount, 0))::BIGINT AS total_sales
    FROM described_sales WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(total_sales) OVER (PARTITION BY country ORDER BY order_date))::BIGINT AS running_sales,
    (sum(total_sales) OVER (PARTITION BY country, year(order_date) ORDER BY order_date))::BIGINT AS year_to_date_sales,
    sum(total_sales) OVER (PARTITION BY country ORDER BY order_date RANGE INTERVAL 27 DAYS PRECEDING) / 28
        AS avg_28_days
FROM days
