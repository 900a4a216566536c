SELECT try_cast(f[1] AS BIGINT) AS cst_id, f[2] AS cst_key, f[3] AS cst_firstname,
    f[4] AS cst_lastname,
    f[5] AS cst_marital_status, f[6] AS cst_gndr, try_cast(f[7] AS DATE) AS cst_create_date
FROM judged_lines WHERE verdict = 'accepted' AND source_name = 'crm_cust_info'
