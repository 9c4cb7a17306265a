-- Each buyer's lifespan, recency and age as calendar differences.
SELECT customer_key, first_order_date, last_order_date, (12 * year(buying) + month(buying))::INT AS lifespan,
    (12 * year(idle) + month(idle))::INT AS recency_months, day(idle)::INT AS recency_day_part,
    year(age(DATE '2026-01-15', birthdate))::INT AS age
FROM (
    SELECT customer_key, birthdate, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        age(max(order_date), min(order_date)) AS buying, age(DATE '2026-01-15', max(order_date)) AS idle
    FROM described_sales WHERE order_date IS NOT NULL GROUP BY ALL
)
