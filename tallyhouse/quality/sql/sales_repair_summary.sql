-- What cleaning changed, per order month.
SELECT date_trunc('month', ordered)::DATE AS order_month, count(*) AS line_count,
    count(*) FILTER (list_count([ordered, shipped, due]) < list_count([sls_order_dt, sls_ship_dt, sls_due_dt]))
        AS dates_lost,
    count(*) FILTER (amount IS DISTINCT FROM sls_sales) AS amounts_changed,
    count(*) FILTER (price IS DISTINCT FROM sls_price) AS prices_changed,
    sum(coalesce(sls_sales, 0))::BIGINT AS raw_sales, sum(coalesce(amount, 0))::BIGINT AS cleaned_sales
FROM repaired_lines GROUP BY ALL
