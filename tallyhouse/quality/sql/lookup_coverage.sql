-- For each lookup, how many matches every left row has, and the right rows that nothing matches.
WITH lefts (lookup_name, key) AS (
    SELECT unnest(['customer_demographics', 'customer_location']), cst_key FROM silver_customers
    UNION ALL SELECT 'product_category', cat_id FROM silver_products WHERE prd_end_dt IS NULL
    UNION ALL SELECT 'sales_product', sls_prd_key FROM silver_sales
    UNION ALL SELECT 'sales_customer', sls_cust_id::VARCHAR FROM silver_sales
), rights (lookup_name, key) AS (
    SELECT 'customer_demographics', cid FROM silver_demographics
    UNION ALL SELECT 'customer_location', cid FROM silver_locations
    UNION ALL SELECT 'product_category', id FROM silver_categories
    UNION ALL SELECT 'sales_product', product_number FROM dim_products
    UNION ALL SELECT 'sales_customer', customer_id::VARCHAR FROM dim_customers
), outcomes AS (
    SELECT lookup_name, coalesce(copies, 0) AS matches
    FROM lefts LEFT JOIN (SELECT *, count(*) AS copies FROM rights GROUP BY ALL) USING (lookup_name, key)
    UNION ALL BY NAME SELECT lookup_name, true AS unused FROM rights ANTI JOIN lefts USING (lookup_name, key)
    UNION ALL BY NAME SELECT unnest([
        'customer_demographics', 'customer_location', 'product_category', 'sales_product', 'sales_customer'
    ]) AS lookup_name
)
SELECT lookup_name, count(matches) AS left_rows, count(*) FILTER (matches = 0) AS unmatched_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows, sum(greatest(matches - 1, 0))::BIGINT AS extra_rows,
    count(unused) AS unused_rows
FROM outcomes GROUP BY ALL
