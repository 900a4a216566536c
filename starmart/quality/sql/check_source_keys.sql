SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'crm_cust_info', cst_id::VARCHAR FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', prd_id::VARCHAR FROM crm_prd_info
    UNION ALL SELECT 'erp_px_cat_g1v2', upper(rtrim(id, ' ')) FROM erp_px_cat_g1v2
    UNION ALL SELECT 'erp_cust_az12', upper(rtrim(cid, ' ')) FROM silver_demographics
    UNION ALL SELECT 'erp_loc_a101', upper(rtrim(cid, ' ')) FROM silver_locations
) keys(table_name, key_value)
GROUP BY table_name, key_value HAVING key_value ISNULL OR row_count > 1
