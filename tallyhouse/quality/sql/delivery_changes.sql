-- Each delivery's records against those of the delivery before, as multisets.
WITH deliveries AS (
    SELECT delivery_date, lead(delivery_date) OVER (ORDER BY delivery_date) AS next_date
    FROM (SELECT DISTINCT delivery_date FROM extract_lines)
), present AS (
    SELECT delivery_date, target_table AS table_name, if(reason = 'quoting', [record], field_values) AS record
    FROM checked_lines
), previous AS (
    SELECT next_date AS delivery_date, table_name, record FROM present JOIN deliveries USING (delivery_date)
), marked AS (
    SELECT *, 'present' AS kind FROM present
    UNION ALL SELECT *, 'added' FROM (SELECT * FROM present EXCEPT ALL SELECT * FROM previous)
    UNION ALL SELECT *, 'removed' FROM (SELECT * FROM previous EXCEPT ALL SELECT * FROM present)
), expected AS (
    SELECT delivery_date, unnest([
        'crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2'
    ]) AS table_name
    FROM deliveries
)
SELECT delivery_date, table_name, count(*) FILTER (kind = 'present') AS records,
    count(*) FILTER (kind = 'added') AS added_records, count(*) FILTER (kind = 'removed') AS removed_records
FROM expected LEFT JOIN marked USING (delivery_date, table_name) GROUP BY ALL
