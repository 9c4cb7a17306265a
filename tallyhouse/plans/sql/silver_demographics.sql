-- ERP demographics without the id prefix and without future birthdates.
SELECT regexp_replace(cid, '^NAS', '') AS cid, if(bdate <= DATE '2026-01-15', bdate, NULL) AS bdate, gen
FROM erp_cust_az12
