-- Pairs of products that share at least three baskets.
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM basket_members
), pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
        a.baskets AS orders_a, b.baskets AS orders_b
    FROM counted a JOIN counted b ON a.basket = b.basket AND a.product < b.product GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, pair_orders * (SELECT count(DISTINCT basket) FROM basket_members) / (orders_a * orders_b) AS lift FROM pairs
