-- Raw order lines with a due date outside the plausible range.
SELECT sls_ord_num, nullif(sls_due_dt, 0) AS sls_due_dt
FROM crm_sales_details r WHERE r.sls_due_dt NOT BETWEEN 19000101 AND 20500101
