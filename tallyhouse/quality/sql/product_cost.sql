-- Product versions with a negative or unknown cost.
SELECT prd_id, prd_key, prd_cost FROM silver_products WHERE coalesce(prd_cost, -1) < 0
