-- One row per customer key with dated sales.
WITH totals AS (
    SELECT customer_key, customer_number, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
        count(DISTINCT order_number) AS orders, sum(sales_amount)::BIGINT AS sales, sum(quantity)::BIGINT AS units,
        count(DISTINCT product_key) AS products
    FROM described_sales WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT t.customer_key, customer_number, customer_name, age,
    coalesce(if(age < 20, 'Under 20', ['20-29', '30-39', '40-49'][age // 10 - 1]), '50 and above') AS age_group,
    if(lifespan < 12 OR sales IS NULL, 'New', if(sales > 5000, 'VIP', 'Regular')) AS customer_segment,
    last_order_date, recency_day_part AS recency, orders AS total_orders, sales AS total_sales,
    units AS total_quantity, products AS total_products, lifespan,
    if(sales = 0, 0, sales // nullif(orders, 0)) AS avg_order_value, sales / greatest(lifespan, 1) AS avg_monthly_spend
FROM totals t JOIN customer_calendar_spans s ON s.customer_key IS NOT DISTINCT FROM t.customer_key
