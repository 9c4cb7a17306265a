-- The customer report per segment.
SELECT customer_segment, count(customer_number) AS total_customers, sum(total_sales)::BIGINT AS total_sales
FROM report_customers GROUP BY ALL
