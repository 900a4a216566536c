WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, nullif(upper(rtrim(cst_key, ' ')), '') AS number
    FROM crm_cust_info WHERE cst_id NOTNULL
), reach(cst_id, other) AS (
    SELECT cst_id, cst_id FROM numbers
    UNION
    SELECT reach.cst_id, there.cst_id
    FROM reach JOIN numbers here ON here.cst_id = reach.other JOIN numbers there USING (number)
)
SELECT cst_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
