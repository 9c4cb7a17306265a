-- The good order lines of all deliveries, typed.
SELECT file_name, line_no, delivery_date, field_values[1] AS sls_ord_num, field_values[2] AS sls_prd_key,
    field_values[3]::BIGINT AS sls_cust_id, field_values[4]::INT AS sls_order_dt, field_values[5]::INT AS sls_ship_dt,
    field_values[6]::INT AS sls_due_dt, field_values[7]::INT AS sls_sales, field_values[8]::INT AS sls_quantity,
    field_values[9]::INT AS sls_price
FROM checked_lines WHERE reason IS NULL AND target_table = 'crm_sales_details'
