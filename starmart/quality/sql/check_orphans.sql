SELECT dimension, key_value, count(*) AS line_count, sum(amount)::BIGINT AS total_sales
FROM (
    SELECT 'customer', sls_cust_id::VARCHAR, sls_sales
    FROM silver_sales ANTI JOIN silver_customers ON cst_id = sls_cust_id
    UNION ALL SELECT 'product', upper(rtrim(sls_prd_key, ' ')), sls_sales
    FROM silver_sales ANTI JOIN (FROM silver_products WHERE prd_end_dt ISNULL)
        ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
) orphans(dimension, key_value, amount)
GROUP BY ALL
