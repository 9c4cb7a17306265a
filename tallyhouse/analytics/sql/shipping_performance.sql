-- Days to ship per country and month, with percentiles picked from the sorted days.
SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS shipped_lines,
    count(*) FILTER (shipping_date > due_date) AS late_lines, avg(shipping_date - order_date) AS avg_days,
    list_sort(list(shipping_date - order_date))[(count(*) * 50 + 99) // 100]::INT AS median_days,
    list_sort(list(shipping_date - order_date))[(count(*) * 95 + 99) // 100]::INT AS p95_days
FROM described_sales WHERE shipping_date >= order_date GROUP BY ALL
