-- Ordered product numbers that are not in the dimension, with the one number that is spelt nearly the same.
WITH unmatched AS (
    SELECT sls_prd_key, count(*) AS line_count, sum(coalesce(sls_sales, 0))::BIGINT AS total_sales
    FROM silver_sales ANTI JOIN dim_products ON product_number = sls_prd_key
    WHERE sls_prd_key IS NOT NULL GROUP BY ALL
)
SELECT sls_prd_key AS product_number, line_count, total_sales,
    if(count(DISTINCT p.product_number) = 1, min(p.product_number), NULL) AS suggested_number
FROM unmatched LEFT JOIN dim_products p ON upper(trim(p.product_number, ' ')) = upper(trim(sls_prd_key, ' '))
GROUP BY ALL
