-- The number of result rows and the verdict of each check of the star schema.
SELECT *, if(result_rows = 0, 'pass', 'fail') AS status
FROM (
    SELECT column_name || '_unique', count(duplicate_count)
    FROM (SELECT unnest(['customer_key', 'customer_id', 'product_key', 'product_number']) AS column_name)
    LEFT JOIN dimension_keys USING (column_name) GROUP BY ALL
    UNION ALL SELECT 'fact_orphans', count(*) FROM fact_orphans
) AS found (check_name, result_rows)
