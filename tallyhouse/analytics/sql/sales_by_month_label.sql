-- The monthly figures under a text label.
SELECT strftime(make_date(order_year, order_month, 1), '%Y-%b') AS order_date, * EXCLUDE (order_year, order_month)
FROM sales_by_month ORDER BY ALL
