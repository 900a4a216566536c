WITH uses(check_name, key_value, in_dimension) AS (
    SELECT 'dim_customers.customer_id', customer_id::VARCHAR, true FROM dim_customers
    UNION ALL SELECT 'dim_customers.customer_id', sls_cust_id::VARCHAR, false FROM silver_sales
    UNION ALL SELECT 'dim_products.product_number', upper(rtrim(product_number, ' ')), true
    FROM dim_products
    UNION ALL SELECT 'dim_products.product_number', upper(rtrim(sls_prd_key, ' ')), false
    FROM silver_sales
)
SELECT check_name, key_value, count(*) FILTER (in_dimension) AS duplicate_count,
    count(key_value) FILTER (NOT in_dimension) AS affected_lines
FROM uses GROUP BY ALL HAVING duplicate_count > 1
