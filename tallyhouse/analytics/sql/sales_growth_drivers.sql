-- Each category's change in yearly sales, split into volume, price, and products that came or went.
WITH years AS (
    SELECT category, product_key, year(order_date)::INT AS order_year,
        sum(sales_amount) AS sales, sum(quantity) AS units
    FROM described_sales
    WHERE order_date IS NOT NULL AND product_key IS NOT NULL AND sales_amount IS NOT NULL AND quantity > 0 GROUP BY ALL
), compared AS (
    SELECT coalesce(n.category, b.category) AS category, coalesce(n.order_year, b.order_year + 1) AS order_year,
        n.sales, b.sales AS base, (n.units - b.units) * b.sales // b.units AS volume
    FROM years n FULL JOIN years b ON n.product_key = b.product_key AND n.order_year = b.order_year + 1
)
SELECT category, order_year,
    coalesce(sum(base), 0)::BIGINT AS previous_sales, coalesce(sum(sales), 0)::BIGINT AS current_sales,
    coalesce(sum(volume), 0)::BIGINT AS volume_effect, coalesce(sum(sales - base - volume), 0)::BIGINT AS price_effect,
    coalesce(sum(sales) FILTER (base IS NULL), 0)::BIGINT AS new_sales,
    coalesce(sum(base) FILTER (sales IS NULL), 0)::BIGINT AS lost_sales
FROM compared
WHERE order_year IN (SELECT order_year FROM years) AND order_year - 1 IN (SELECT order_year FROM years)
GROUP BY ALL
