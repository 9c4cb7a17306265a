-- Every delivered line but the headers, with its field values and the reason, if any, for rejecting it.
-- A table's layout has one letter per column: text, int, bigint or date.
WITH records AS (
    SELECT *, regexp_replace(raw_line, '\r$', '') || ',' AS record,
        MAP {
            'crm_cust_info': 'btttttd', 'crm_prd_info': 'bttttdd', 'crm_sales_details': 'ttbiiiiii',
            'erp_cust_az12': 'tdt', 'erp_loc_a101': 'tt', 'erp_px_cat_g1v2': 'tttt'
        }[target_table] AS layout
    FROM extract_lines WHERE line_no <> 1
), split AS (
    SELECT *, regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, '')) FOR f IN fields] AS field_values
    FROM records
)
SELECT *, CASE
    WHEN layout IS NULL THEN 'unknown_table'
    WHEN array_to_string(fields, ',') || ',' IS DISTINCT FROM record THEN 'quoting'
    WHEN len(fields) <> len(layout) THEN 'field_count'
    WHEN list_bool_or([v IS NOT NULL AND CASE layout[n]
        WHEN 'i' THEN try_cast(regexp_extract(v, '^ *([+-]?[0-9]+) *$', 1) AS INT) IS NULL
        WHEN 'b' THEN try_cast(regexp_extract(v, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) IS NULL
        WHEN 'd' THEN coalesce(year(try_cast(regexp_extract(v, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)), 0) < 1
    END FOR v, n IN field_values]) THEN 'bad_value'
    WHEN list_bool_or([layout[n] = 't' AND length(v) > 50 FOR v, n IN field_values]) THEN 'too_long'
END AS reason
FROM split
