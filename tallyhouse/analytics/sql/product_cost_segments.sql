-- Current products per cost range.
SELECT if(cost <= 1000, if(cost > 500, '500-1000', if(cost >= 100, '100-500', 'below 100')), 'above 1000')
    AS cost_range, count(*) AS total_products
FROM dim_products GROUP BY ALL ORDER BY total_products DESC
