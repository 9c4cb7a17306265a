-- ERP locations without hyphens in the id and with standard country names.
SELECT translate(cid, '-', '') AS cid,
    coalesce(MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[given], given, 'n/a') AS cntry
FROM (SELECT cid, nullif(trim(cntry, ' '), '') AS given FROM erp_loc_a101)
