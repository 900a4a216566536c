WITH added AS (
    SELECT sls_ord_num,
        if(sls_order_dt BETWEEN 10000000 AND 99999999,
            try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE, NULL) AS day,
        coalesce(sls_quantity * abs(sls_price::BIGINT), if(sls_sales > 0, sls_sales, NULL))
            AS amount
    FROM delivered_crm_sales_details WHERE sls_ord_num IS NOT NULL
), fates AS (
    SELECT sls_order_dt AS day, sls_sales AS amount,
        if(sls_ord_num IN (SELECT sls_ord_num FROM added), 'removed', 'kept') AS fate
    FROM silver_sales
    UNION ALL SELECT day, amount, 'added' FROM added
)
SELECT date_trunc('month', day)::DATE AS month_start,
    count(*) FILTER (fate <> 'added') AS lines_before,
    count(*) FILTER (fate = 'removed') AS lines_removed,
    count(*) FILTER (fate = 'added') AS lines_added,
    count(*) FILTER (fate <> 'removed') AS lines_after,
    (sum(amount) FILTER (fate <> 'removed'))::BIGINT AS sales_after
FROM fates GROUP BY ALL
