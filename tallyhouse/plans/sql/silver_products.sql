-- Every product version, cleaned, and ending the day before its successor starts.
SELECT r.prd_id, translate(r.prd_key[:5], '-', '_') AS cat_id, r.prd_key[7:] AS prd_key, r.prd_nm,
    try_cast(regexp_extract(coalesce(r.prd_cost, '0'), '^ *([+-]?[0-9]+) *$', 1) AS INT) AS prd_cost,
    MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Outher Sales', 'T': 'Touring'}[upper(trim(r.prd_line, ' '))] AS prd_line,
    r.prd_start_dt, lead(r.prd_start_dt - 1) OVER history AS prd_end_dt
FROM crm_prd_info r
WINDOW history AS (PARTITION BY r.prd_key ORDER BY r.prd_start_dt, r.prd_id, r.prd_nm, r.prd_cost, r.prd_line)
