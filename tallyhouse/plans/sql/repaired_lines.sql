-- Every raw order line beside its cleaned dates, amount and price.
SELECT *,
    try(make_date(sls_order_dt // 10000, sls_order_dt // 100 % 100,
        if(sls_order_dt BETWEEN 10000000 AND 99999999, sls_order_dt % 100, NULL))) AS ordered,
    try(make_date(sls_ship_dt // 10000, sls_ship_dt // 100 % 100,
        if(sls_ship_dt BETWEEN 10000000 AND 99999999, sls_ship_dt % 100, NULL))) AS shipped,
    try(make_date(sls_due_dt // 10000, sls_due_dt // 100 % 100,
        if(sls_due_dt BETWEEN 10000000 AND 99999999, sls_due_dt % 100, NULL))) AS due,
    sls_quantity * abs(sls_price::BIGINT) AS computed,
    if(coalesce(sls_sales, 0) <= 0 OR sls_sales <> computed, computed, sls_sales) AS amount,
    if(coalesce(sls_price, 0) <= 0, sls_sales::BIGINT // nullif(sls_quantity, 0), sls_price) AS price
FROM crm_sales_details
