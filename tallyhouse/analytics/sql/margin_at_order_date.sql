-- Yearly margins, with each line costed by the latest version that had started.
WITH versions AS (
    SELECT DISTINCT ON (prd_key, prd_start_dt) * FROM silver_products WHERE prd_start_dt IS NOT NULL
    ORDER BY prd_key, prd_start_dt, prd_id DESC NULLS FIRST, prd_cost DESC NULLS FIRST
)
SELECT sls_prd_key AS product_number, year(sls_order_dt)::INT AS order_year, count(*) AS line_count,
    sum(sls_sales)::BIGINT AS total_sales, count(prd_cost) AS costed_lines,
    sum(sls_quantity::BIGINT * prd_cost)::BIGINT AS total_cost,
    sum(sls_sales - sls_quantity::BIGINT * prd_cost)::BIGINT AS margin
FROM silver_sales ASOF LEFT JOIN versions ON prd_key = sls_prd_key AND prd_start_dt <= sls_order_dt
WHERE COLUMNS(['sls_prd_key', 'sls_order_dt', 'sls_sales', 'sls_quantity']) IS NOT NULL GROUP BY ALL
