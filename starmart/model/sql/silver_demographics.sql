SELECT if(lower(cid[:3]) = 'nas', cid[4:], cid) AS cid,
    if(bdate <= DATE '2026-01-31', bdate, NULL) AS bdate,
    coalesce(
        MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))],
        'n/a'
    ) AS gen
FROM erp_cust_az12
