SELECT f[1] AS cid, try_cast(f[2] AS DATE) AS bdate, f[3] AS gen
FROM judged_lines WHERE verdict = 'accepted' AND source_name = 'erp_cust_az12'
