-- The slope of log units on log price, both taken relative to the product's mean.
SELECT category_id, count(*) AS line_count, count(DISTINCT product_key) AS product_count,
    if(bool_or(prices > 1), sum(x * y) / sum(x * x), NULL) AS elasticity
FROM (
    SELECT category_id, product_key, count(DISTINCT price) OVER product AS prices,
        ln(price) - avg(ln(price)) OVER product AS x, ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM described_sales WHERE product_key IS NOT NULL AND quantity > 0 AND price > 0
    WINDOW product AS (PARTITION BY product_key)
)
GROUP BY ALL
