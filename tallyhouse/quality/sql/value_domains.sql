-- The values of the coded silver columns.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'cst_marital_status', cst_marital_status FROM silver_customers
    UNION ALL SELECT 'prd_line', prd_line FROM silver_products
    UNION ALL SELECT 'gen', gen FROM silver_demographics
    UNION ALL SELECT 'cntry', cntry FROM silver_locations
    UNION ALL SELECT 'maintenance', maintenance FROM silver_categories
) AS codes (column_name, found_value)
GROUP BY ALL ORDER BY ALL
