-- The five sold product names with the lowest revenue.
SELECT * FROM product_name_revenue ORDER BY total_revenue, product_name LIMIT 5
