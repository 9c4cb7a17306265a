-- The dimension's keys, then one more for each id that only the delta knows.
WITH arrivals AS (
    SELECT cst_id FROM crm_cust_delta WHERE cst_id IS NOT NULL EXCEPT SELECT customer_id FROM dim_customers
)
SELECT customer_key, customer_id, false AS is_new, 0::BIGINT AS resolved_lines FROM dim_customers
UNION ALL
SELECT (SELECT count(*) FROM dim_customers) + row_number() OVER (ORDER BY cst_id), cst_id, true,
    (SELECT count(*) FROM crm_sales_details WHERE sls_cust_id = cst_id)
FROM arrivals
