-- Customers per segment, where undated sales count toward spending.
SELECT if(years >= 1 AND spent IS NOT NULL, if(spent > 5000, 'VIP', 'Regular'), 'New') AS customer_segment,
    count(customer_key) AS total_customers
FROM (
    SELECT customer_key, year(age(max(order_date), min(order_date))) AS years, sum(sales_amount) AS spent
    FROM fact_sales GROUP BY ALL
)
GROUP BY ALL ORDER BY total_customers DESC
