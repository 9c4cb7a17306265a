-- What bronze shows after each delivery, if only complete and faultless ones load.
WITH expected AS (
    SELECT DISTINCT delivery_date, unnest([
        'crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2'
    ]) AS target_table
    FROM extract_lines
), delivered AS (
    SELECT delivery_date, target_table, count(line_no) AS lines, count(nullif(line_no, 1)) AS records
    FROM expected LEFT JOIN extract_lines USING (delivery_date, target_table) GROUP BY ALL
), loaded AS (
    SELECT * FROM delivered
    WHERE delivery_date NOT IN (SELECT delivery_date FROM delivered WHERE lines = 0)
        AND delivery_date NOT IN (SELECT delivery_date FROM checked_lines WHERE reason IS NOT NULL)
)
SELECT d.delivery_date, d.target_table AS table_name,
    if(l.delivery_date = d.delivery_date, 'loaded', 'failed') AS status, d.records AS delivered_rows,
    coalesce(l.records, 0) AS visible_rows, l.delivery_date AS visible_delivery
FROM delivered d ASOF LEFT JOIN loaded l ON l.target_table = d.target_table AND l.delivery_date <= d.delivery_date
