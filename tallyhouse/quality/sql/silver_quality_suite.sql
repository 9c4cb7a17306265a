-- The number of result rows and the verdict of each silver check.
SELECT *, if(check_name LIKE '%values', 'profile', if(result_rows = 0, 'pass', 'fail')) AS status
FROM (
    SELECT 'customer_id', count(*) FROM key_violations WHERE layer = 'silver' AND table_name = 'crm_cust_info'
    UNION ALL SELECT 'product_id', count(*) FROM key_violations WHERE layer = 'silver' AND table_name = 'crm_prd_info'
    UNION ALL SELECT 'customer_spaces', count(*) FROM silver_customers WHERE regexp_matches(cst_key, '^ | $')
    UNION ALL SELECT 'product_spaces', count(*) FROM silver_products WHERE regexp_matches(prd_nm, '^ | $')
    UNION ALL SELECT 'category_spaces', count(*) FROM silver_categories
    WHERE list_bool_or([regexp_matches(t, '^ | $') FOR t IN [cat, subcat, maintenance]])
    UNION ALL SELECT 'marital_values', count(*) FROM value_domains WHERE column_name = 'cst_marital_status'
    UNION ALL SELECT 'product_line_values', count(*) FROM value_domains WHERE column_name = 'prd_line'
    UNION ALL SELECT 'gender_values', count(*) FROM value_domains WHERE column_name = 'gen'
    UNION ALL SELECT 'country_values', count(*) FROM value_domains WHERE column_name = 'cntry'
    UNION ALL SELECT 'maintenance_values', count(*) FROM value_domains WHERE column_name = 'maintenance'
    UNION ALL SELECT 'product_cost', count(*) FROM product_cost
    UNION ALL SELECT 'product_date_order', count(*) FROM product_date_order
    UNION ALL SELECT 'raw_due_date', count(*) FROM raw_due_date
    UNION ALL SELECT 'sales_date_order', count(*) FROM sales_date_order
    UNION ALL SELECT 'sales_consistency', count(*) FROM sales_consistency
    UNION ALL SELECT 'birthdate_range', count(*) FROM birthdate_range
) AS found (check_name, result_rows)
