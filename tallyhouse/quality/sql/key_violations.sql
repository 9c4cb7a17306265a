-- Null or repeated customer and product ids in bronze and silver.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'bronze', 'crm_cust_info', cst_id FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_prd_info', prd_id FROM crm_prd_info
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id FROM silver_customers
    UNION ALL SELECT 'silver', 'crm_prd_info', prd_id FROM silver_products
) AS ids (layer, table_name, key_value)
GROUP BY ALL HAVING key_value IS NULL OR row_count > 1
