-- Dated sales per calendar month.
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
    sum(sales_amount)::BIGINT AS total_sales, count(DISTINCT customer_key) AS total_customers,
    sum(quantity)::BIGINT AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL ORDER BY ALL
