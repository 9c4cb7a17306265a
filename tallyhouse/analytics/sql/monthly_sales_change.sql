-- Each product's and country's months against one and twelve months before.
WITH months AS (
    SELECT entity_type, entity, date_trunc('month', order_date)::DATE AS order_month,
        sum(sales_amount)::BIGINT AS total_sales
    FROM (
        SELECT *, unnest(['product', 'country']) AS entity_type, unnest([product_number, country]) AS entity
        FROM described_sales WHERE order_date IS NOT NULL AND sales_amount IS NOT NULL
    )
    GROUP BY ALL
)
SELECT m.*, m.total_sales - a.total_sales AS mom_change, m.total_sales - b.total_sales AS yoy_change
FROM months m
LEFT JOIN months a ON a.entity_type = m.entity_type AND a.entity IS NOT DISTINCT FROM m.entity
    AND a.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN months b ON b.entity_type = m.entity_type AND b.entity IS NOT DISTINCT FROM m.entity
    AND b.order_month = m.order_month - INTERVAL 12 MONTH
