-- Rows, nulls and distinct values of each silver column. The load time is one value per load.
WITH per_table AS (
    SELECT 'crm_cust_info' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM (SELECT *, 1 AS dwh_create_date FROM silver_customers)
    UNION ALL BY NAME
    SELECT 'crm_prd_info' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM (SELECT *, 1 AS dwh_create_date FROM silver_products)
    UNION ALL BY NAME
    SELECT 'crm_sales_details' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM (SELECT *, 1 AS dwh_create_date FROM silver_sales)
    UNION ALL BY NAME
    SELECT 'erp_cust_az12' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM (SELECT *, 1 AS dwh_create_date FROM silver_demographics)
    UNION ALL BY NAME
    SELECT 'erp_loc_a101' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM (SELECT *, 1 AS dwh_create_date FROM silver_locations)
    UNION ALL BY NAME
    SELECT 'erp_px_cat_g1v2' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
    FROM (SELECT *, 1 AS dwh_create_date FROM silver_categories)
)
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
FROM (UNPIVOT per_table ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE counts)
