SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id,
    if(COLUMNS('_dt$') BETWEEN 10000000 AND 99999999,
        try_strptime(COLUMNS('_dt$')::VARCHAR, '%Y%m%d')::DATE, NULL),
    CASE WHEN s.sls_quantity NOTNULL AND s.sls_price NOTNULL
            THEN s.sls_quantity * abs(s.sls_price::BIGINT)
        WHEN s.sls_sales > 0 THEN s.sls_sales END AS sls_sales,
    s.sls_quantity,
    CASE WHEN s.sls_price > 0 THEN s.sls_price
        WHEN s.sls_quantity <> 0 THEN s.sls_sales::BIGINT // s.sls_quantity END AS sls_price
FROM crm_sales_details s
