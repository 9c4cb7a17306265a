-- The days between each repeat buyer's order days.
SELECT sls_cust_id AS customer_id, count(*) AS order_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
    max(gap)::INT AS longest_gap
FROM (
    SELECT *, sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) AS gap
    FROM (SELECT DISTINCT sls_cust_id, sls_order_dt FROM silver_sales) WHERE COLUMNS(*) IS NOT NULL
)
GROUP BY ALL HAVING count(*) >= 2
