-- Current product versions with every matching category row, numbered.
SELECT row_number() OVER (
    ORDER BY start_date, product_number, product_id, product_name, category_id, category, subcategory, maintenance,
        cost, product_line
) AS product_key, *
FROM (
    SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name, cat_id AS category_id,
        cat AS category, subcat AS subcategory, maintenance, prd_cost AS cost, prd_line AS product_line,
        prd_start_dt AS start_date
    FROM silver_products LEFT JOIN silver_categories ON id = cat_id
    WHERE prd_end_dt IS NULL
)
