WITH dates AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
        unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt']) AS column_name,
        unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS raw_value
    FROM crm_sales_details
)
FROM dates
WHERE length(raw_value::TEXT) = 8
    AND (raw_value < 0 OR try_strptime(raw_value::TEXT, '%Y%m%d') ISNULL)
