-- Sets of products in at least twenty baskets, grown by one larger product at a time.
WITH RECURSIVE bundles AS (
    SELECT basket, [product] AS products FROM basket_members
    UNION ALL
    SELECT basket, list_append(products, product) FROM bundles JOIN basket_members USING (basket)
    WHERE product > products[-1] QUALIFY count(*) OVER (PARTITION BY products, product) >= 20
)
SELECT products, len(products)::INT AS bundle_size, count(*) AS total_orders,
    count(*) / (SELECT count(DISTINCT basket) FROM basket_members) AS support
FROM bundles WHERE len(products) >= 2 GROUP BY products
