-- Sales per subcategory, per category and in total.
SELECT ['subcategory', 'category', 'total'][1 + grouping(category) + grouping(subcategory)] AS grain,
    category, subcategory, sum(coalesce(sales_amount, 0))::BIGINT AS total_sales,
    sum(coalesce(quantity, 0))::BIGINT AS total_quantity, count(DISTINCT order_number) AS total_orders,
    sum(coalesce(sales_amount, 0)) / (SELECT nullif(sum(sales_amount), 0) FROM fact_sales) AS sales_share
FROM described_sales GROUP BY ROLLUP (category, subcategory) HAVING count(*) > 0
