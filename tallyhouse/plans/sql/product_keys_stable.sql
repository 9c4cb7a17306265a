-- The dimension's keys, then one more for each current number that only the merged history knows.
WITH arrivals AS (
    SELECT prd_key, min(prd_start_dt) AS started
    FROM silver_products_merge ANTI JOIN dim_products ON prd_key = product_number
    WHERE prd_end_dt IS NULL AND prd_key IS NOT NULL GROUP BY prd_key
)
SELECT product_key, product_number, false AS is_new FROM dim_products
UNION ALL
SELECT (SELECT count(*) FROM dim_products) + row_number() OVER (ORDER BY started, prd_key), prd_key, true FROM arrivals
