-- One row per product key with dated sales.
WITH totals AS (
    SELECT product_key, product_name, category, subcategory, cost, max(order_date) AS last_sale_date,
        age(max(order_date), min(order_date)) AS selling, age(DATE '2026-01-15', max(order_date)) AS idle,
        count(DISTINCT order_number) AS orders, sum(sales_amount)::BIGINT AS sales, sum(quantity)::BIGINT AS units,
        count(DISTINCT customer_key) AS customers, favg(sales_amount / nullif(quantity, 0)) AS unit_price
    FROM described_sales WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT product_key, product_name, category, subcategory, cost, last_sale_date,
    (12 * year(idle) + month(idle))::INT AS recency_in_months,
    if(sales > 50000, 'High-Performer', if(sales >= 10000, 'Mid-Range', 'Low-Performer')) AS product_segment,
    (12 * year(selling) + month(selling))::INT AS lifespan, orders AS total_orders, sales AS total_sales,
    units AS total_quantity, customers AS total_customers,
    round(unit_price::DECIMAL(28, 9), 1)::DOUBLE AS avg_selling_price,
    if(orders = 0, 0, sales // orders) AS avg_order_revenue, sales / greatest(lifespan, 1) AS avg_monthly_revenue
FROM totals
