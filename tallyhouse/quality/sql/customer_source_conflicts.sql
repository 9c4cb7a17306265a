-- Customer numbers with more than one stated gender, birthdate or country.
SELECT customer_number, attribute, min(stated) AS lowest_value, max(stated) AS highest_value, count(*) AS statements
FROM (
    SELECT cst_key, 'gender', cst_gender FROM silver_customers
    UNION ALL SELECT cid, 'gender', 'Female' FROM silver_demographics WHERE upper(trim(gen, ' ')) IN ('F', 'FEMALE')
    UNION ALL SELECT cid, 'gender', 'Male' FROM silver_demographics WHERE upper(trim(gen, ' ')) IN ('M', 'MALE')
    UNION ALL SELECT cid, 'birthdate', bdate::VARCHAR FROM silver_demographics
    UNION ALL SELECT cid, 'country', cntry FROM silver_locations
) AS said (customer_number, attribute, stated)
WHERE customer_number IS NOT NULL AND stated <> 'n/a' GROUP BY ALL HAVING count(DISTINCT stated) > 1
