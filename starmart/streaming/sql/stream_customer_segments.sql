SELECT sls_cust_id, min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
    date_diff('month', first_order_date, last_order_date)::INT AS lifespan,
    sum(sls_sales)::BIGINT AS total_sales,
    if(lifespan >= 12 AND total_sales NOTNULL, if(total_sales > 5000, 'VIP', 'Regular'), 'New')
        AS customer_segment
FROM silver_sales WHERE sls_cust_id NOTNULL AND sls_order_dt NOTNULL GROUP BY sls_cust_id
