-- The ten customers with the highest revenue.
SELECT customer_key, first_name, last_name, sum(sales_amount)::BIGINT AS total_revenue
FROM described_sales GROUP BY ALL ORDER BY total_revenue DESC NULLS FIRST, customer_key LIMIT 10
