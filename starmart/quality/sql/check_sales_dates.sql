WITH flagged AS (
    SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt,
        nullif(s.sls_due_dt, 0) AS sls_due_dt,
        [if(n BETWEEN 10000000 AND 99999999, try_strptime(n::VARCHAR, '%Y%m%d'), NULL)
            FOR n IN [sls_order_dt, sls_ship_dt, s.sls_due_dt]] AS days,
        (s.sls_due_dt NOT BETWEEN 19000101 AND 20500101) IS TRUE AS bad_due_date
    FROM crm_sales_details s
)
SELECT * EXCLUDE (days), (days[1] > days[2]) IS TRUE AS ordered_after_shipping,
    (days[1] > days[3]) IS TRUE AS ordered_after_due
FROM flagged WHERE bad_due_date OR ordered_after_shipping OR ordered_after_due
