-- Current products without a sale in the last year.
SELECT p.product_key, product_number, product_name, category, start_date, max(order_date) AS last_sale_date,
    count(f.product_key) = 0 AS never_sold
FROM dim_products p LEFT JOIN fact_sales f ON f.product_key = p.product_key
GROUP BY ALL HAVING count(*) FILTER (order_date > DATE '2025-01-15') = 0
