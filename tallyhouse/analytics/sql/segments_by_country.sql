-- The customer report per country and segment.
SELECT *, total_customers / nullif(sum(total_customers) OVER (PARTITION BY country), 0) AS customer_share
FROM (
    SELECT country, customer_segment, count(customer_key) AS total_customers, sum(total_sales)::BIGINT AS total_sales
    FROM report_customers LEFT JOIN dim_customers USING (customer_key) GROUP BY ALL
)
