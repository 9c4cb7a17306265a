-- Every order line on every day on which it was open.
WITH open_days AS (
    SELECT category, sales_amount, due_date, shipping_date,
        order_date + unnest(range(least(shipping_date, DATE '2026-01-16') - order_date))::INT AS backlog_date
    FROM described_sales WHERE order_date IS NOT NULL
)
SELECT category, backlog_date, count(*) AS open_lines, coalesce(sum(sales_amount), 0)::BIGINT AS open_sales,
    count(*) FILTER (due_date < backlog_date) AS overdue_lines,
    count(*) FILTER (shipping_date IS NULL) AS no_ship_date_lines
FROM open_days GROUP BY ALL
