-- The product names in the top five revenue ranks.
SELECT *, rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS rank_products
FROM product_name_revenue QUALIFY rank_products <= 5
