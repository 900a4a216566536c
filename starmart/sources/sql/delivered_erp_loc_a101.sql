SELECT f[1] AS cid, f[2] AS cntry
FROM judged_lines WHERE verdict = 'accepted' AND source_name = 'erp_loc_a101'
