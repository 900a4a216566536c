SELECT * REPLACE (
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr
)
FROM (
    SELECT DISTINCT ON (cst_id) * FROM crm_cust_info WHERE cst_id NOTNULL
    ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
        cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
        cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST
)
