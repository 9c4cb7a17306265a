-- The delta's order lines that have an order number, cleaned.
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    if(COLUMNS('_dt$') BETWEEN 10000000 AND 99999999,
        try(make_date(COLUMNS('_dt$') // 10000, COLUMNS('_dt$') // 100 % 100, COLUMNS('_dt$') % 100)), NULL),
    if(coalesce(r.sls_sales, 0) <= 0 OR r.sls_sales <> computed, computed, r.sls_sales) AS sls_sales, sls_quantity,
    if(coalesce(r.sls_price, 0) <= 0, r.sls_sales::BIGINT // nullif(sls_quantity, 0), r.sls_price) AS sls_price
FROM (SELECT *, sls_quantity * abs(sls_price::BIGINT) AS computed FROM crm_sales_delta) r
WHERE sls_ord_num IS NOT NULL
