-- The stored lines of orders that were not sent again, and all arriving lines.
SELECT * FROM silver_sales ANTI JOIN arriving_lines USING (sls_ord_num)
UNION ALL SELECT * FROM arriving_lines
