-- Per id, the newer of the stored and the arriving record; the arriving one wins a tie.
WITH arriving AS (
    SELECT DISTINCT ON (r.cst_id) r.* REPLACE (
        trim(r.cst_firstname, ' ') AS cst_firstname,
        trim(r.cst_lastname, ' ') AS cst_lastname,
        coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(r.cst_gender, ' '))], 'n/a') AS cst_gender
    )
    FROM crm_cust_delta r
    WHERE r.cst_id IS NOT NULL
    ORDER BY r.cst_id, r.cst_create_date DESC NULLS FIRST,
        r.cst_key, r.cst_firstname, r.cst_lastname, r.cst_marital_status, r.cst_gender
), rivals AS (
    SELECT *, false AS is_delta FROM silver_customers UNION ALL SELECT *, true FROM arriving
)
SELECT * EXCLUDE is_delta, if(
    count(*) OVER (PARTITION BY cst_id) = 1, if(is_delta, 'inserted', 'untouched'), if(is_delta, 'updated', 'stale')
) AS merge_action
FROM rivals
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS FIRST, is_delta DESC) = 1
