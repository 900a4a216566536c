SELECT try_cast(f[1] AS BIGINT) AS prd_id, f[2] AS prd_key, f[3] AS prd_nm,
    try_cast(f[4] AS INT) AS prd_cost,
    f[5] AS prd_line, try_cast(f[6] AS TIMESTAMP) AS prd_start_dt,
    try_cast(f[7] AS TIMESTAMP) AS prd_end_dt
FROM judged_lines WHERE verdict = 'accepted' AND source_name = 'crm_prd_info'
