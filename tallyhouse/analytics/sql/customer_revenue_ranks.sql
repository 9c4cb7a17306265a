-- Every buying customer's three kinds of rank by revenue.
SELECT *, rank() OVER richest AS revenue_rank, dense_rank() OVER richest AS dense_revenue_rank,
    row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, customer_key) AS revenue_position
FROM (SELECT customer_key, sum(sales_amount)::BIGINT AS total_revenue FROM fact_sales GROUP BY ALL)
WINDOW richest AS (ORDER BY total_revenue DESC NULLS FIRST)
