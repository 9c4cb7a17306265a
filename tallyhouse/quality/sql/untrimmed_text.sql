-- Silver values with an outer space.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'cst_key', cst_key FROM silver_customers
    UNION ALL SELECT 'prd_nm', prd_nm FROM silver_products
    UNION ALL SELECT unnest(['cat', 'subcat', 'maintenance']), unnest([cat, subcat, maintenance]) FROM silver_categories
) AS texts (column_name, padded_value)
WHERE regexp_matches(padded_value, '^ | $') GROUP BY ALL
