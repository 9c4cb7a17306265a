-- Customers per pair of segments a year ago and now.
WITH histories AS (
    SELECT customer_key, cutoff, sum(sales_amount) AS spent, year(age(max(order_date), min(order_date))) AS years
    FROM (SELECT *, unnest([DATE '2025-01-15', DATE '2026-01-15']) AS cutoff FROM fact_sales)
    WHERE customer_key IS NOT NULL AND order_date <= cutoff GROUP BY ALL
), labelled AS (
    SELECT *, if(years >= 1 AND spent IS NOT NULL, if(spent > 5000, 'VIP', 'Regular'), 'New') AS segment FROM histories
)
SELECT coalesce(a.segment, 'None') AS from_segment, b.segment AS to_segment, count(*) AS total_customers,
    sum(coalesce(b.spent, 0) - coalesce(a.spent, 0))::BIGINT AS sales_in_between
FROM labelled b LEFT JOIN labelled a ON a.customer_key = b.customer_key AND a.cutoff < b.cutoff
WHERE b.cutoff = DATE '2026-01-15' GROUP BY ALL
