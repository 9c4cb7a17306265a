-- Earning products, classed by the share of sales that precedes them.
SELECT product_key, total_sales, so_far / everything AS cumulative_share,
    if(100 * (so_far - total_sales) < 80 * everything, 'A',
        if(100 * (so_far - total_sales) < 95 * everything, 'B', 'C')) AS abc_class
FROM (
    SELECT *, sum(total_sales) OVER (ORDER BY total_sales DESC, product_key) AS so_far,
        sum(total_sales) OVER () AS everything
    FROM (SELECT product_key, sum(sales_amount)::BIGINT AS total_sales FROM fact_sales GROUP BY ALL)
    WHERE product_key IS NOT NULL AND total_sales > 0
)
