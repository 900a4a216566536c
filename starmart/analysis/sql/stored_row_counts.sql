-- The rows of the sixteen tables of a warehouse that is loaded from the source tables.
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, count(*) AS row_count FROM crm_cust_info
UNION ALL SELECT 'bronze', 'crm_prd_info', count(*) FROM crm_prd_info
UNION ALL SELECT 'bronze', 'crm_sales_details', count(*) FROM crm_sales_details
UNION ALL SELECT 'bronze', 'erp_cust_az12', count(*) FROM erp_cust_az12
UNION ALL SELECT 'bronze', 'erp_loc_a101', count(*) FROM erp_loc_a101
UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
UNION ALL SELECT 'silver', 'crm_cust_info', count(*) FROM silver_customers
UNION ALL SELECT 'silver', 'crm_prd_info', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'crm_sales_details', count(*) FROM silver_sales
UNION ALL SELECT 'silver', 'erp_cust_az12', count(*) FROM silver_demographics
UNION ALL SELECT 'silver', 'erp_loc_a101', count(*) FROM silver_locations
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'gold', 'dim_date', count(*) FROM dim_date
