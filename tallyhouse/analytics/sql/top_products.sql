-- The five product names with the highest revenue.
SELECT * FROM product_name_revenue ORDER BY total_revenue DESC NULLS FIRST, product_name LIMIT 5
