-- Every delivered line with its fields and its verdict.
WITH layouts(source_name, kinds) AS (VALUES
    ('crm_cust_info', ['long', 'text', 'text', 'text', 'text', 'text', 'date']),
    ('crm_prd_info', ['long', 'text', 'text', 'int', 'text', 'stamp', 'stamp']),
    ('crm_sales_details', ['text', 'text', 'long', 'int', 'int', 'int', 'int', 'int', 'int']),
    ('erp_cust_az12', ['text', 'date', 'text']),
    ('erp_loc_a101', ['text', 'text']),
    ('erp_px_cat_g1v2', ['text', 'text', 'text', 'text'])
), cut AS (
    SELECT *, string_split(regexp_replace(line_text, '\r\z', ''), ',') AS fields
    FROM source_file_lines LEFT JOIN layouts USING (source_name)
), cells AS (
    SELECT file_name, line_no, unnest(fields) AS cell, unnest(kinds) AS kind FROM cut
), faults AS (
    SELECT file_name, line_no,
        bool_or(kind = 'text' AND length(cell) > 50) AS too_long,
        bool_or(cell <> '' AND NOT CASE
            WHEN kind = 'text' THEN true
            WHEN kind IN ('int', 'long') THEN regexp_full_match(cell, '-?[0-9]+')
                AND if(kind = 'int', try_cast(cell AS INT), try_cast(cell AS BIGINT)) IS NOT NULL
            ELSE regexp_full_match(cell[:10], '\d{4}-\d\d-\d\d') AND cell[:4] <> '0000'
                AND try_cast(cell[:10] AS DATE) IS NOT NULL
                AND (length(cell) = 10 OR kind = 'stamp'
                    AND regexp_full_match(cell[11:], ' \d\d:[0-5]\d:[0-5]\d')
                    AND cell[12:13] < '24')
        END) AS bad_value
    FROM cells GROUP BY ALL
)
SELECT file_name, line_no, source_name, line_text,
    [nullif(cell, '') FOR cell IN fields] AS f,
    CASE WHEN kinds IS NULL OR line_no = 1 OR fields = [''] THEN 'skipped'
        WHEN len(fields) <> len(kinds) THEN 'field_count'
        WHEN bad_value THEN 'bad_value'
        WHEN too_long THEN 'too_long'
        ELSE 'accepted' END AS verdict
FROM cut JOIN faults USING (file_name, line_no)
