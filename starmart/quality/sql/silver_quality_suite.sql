WITH verdicts(check_name, offends) AS (
    SELECT 'customer_id', cst_id ISNULL OR count(*) OVER (PARTITION BY cst_id) > 1
    FROM silver_customers
    UNION ALL SELECT 'product_id', prd_id ISNULL OR count(*) OVER (PARTITION BY prd_id) > 1
    FROM silver_products
    UNION ALL SELECT 'customer_key_spaces', ' ' IN (cst_key[1], cst_key[-1]) FROM silver_customers
    UNION ALL SELECT 'product_name_spaces', ' ' IN (prd_nm[1], prd_nm[-1]) FROM silver_products
    UNION ALL SELECT 'category_spaces',
        ' ' IN (cat[1], cat[-1], subcat[1], subcat[-1], maintenance[1], maintenance[-1])
    FROM erp_px_cat_g1v2
    UNION ALL SELECT 'product_cost', coalesce(prd_cost, -1) < 0 FROM silver_products
    UNION ALL SELECT 'product_dates', prd_start_dt > prd_end_dt FROM silver_products
    UNION ALL SELECT 'raw_due_date', sls_due_dt NOT BETWEEN 19000101 AND 20500101
    FROM crm_sales_details
    UNION ALL SELECT 'sales_date_order', sls_ship_dt < sls_order_dt OR sls_due_dt < sls_order_dt
    FROM silver_sales
    UNION ALL SELECT 'sales_arithmetic', inconsistent FROM checked_amounts
    UNION ALL SELECT 'birthdate_range', bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2026-01-31'
    FROM silver_demographics
), checks AS (
    SELECT unnest(['customer_id', 'product_id', 'customer_key_spaces', 'product_name_spaces',
        'category_spaces', 'product_cost', 'product_dates', 'raw_due_date', 'sales_date_order',
        'sales_arithmetic', 'birthdate_range']) AS name
)
SELECT name AS check_name, count(verdicts.check_name) AS rows_checked,
    count(*) FILTER (offends) AS violations, violations = 0 AS passed
FROM checks LEFT JOIN verdicts ON name = verdicts.check_name GROUP BY name
