-- Repeated surrogate and natural keys of the dimensions.
SELECT *, count(*) AS duplicate_count
FROM (
    SELECT unnest(['customer_key', 'customer_id']), unnest([customer_key, customer_id])::VARCHAR FROM dim_customers
    UNION ALL
    SELECT unnest(['product_key', 'product_number']), unnest([product_key::VARCHAR, product_number]) FROM dim_products
) AS keys (column_name, key_value)
GROUP BY ALL HAVING duplicate_count > 1
