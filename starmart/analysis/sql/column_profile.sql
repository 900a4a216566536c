WITH declared(ordinal_position, column_name, data_type) AS (VALUES
    (1, 'customer_key', 'bigint'), (2, 'customer_id', 'bigint'), (3, 'customer_number', 'string'),
    (4, 'first_name', 'string'), (5, 'last_name', 'string'), (6, 'country', 'string'),
    (7, 'marital_status', 'string'), (8, 'gender', 'string'), (9, 'birthdate', 'date'),
    (10, 'create_date', 'date')
), filled AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM dim_customers) ON COLUMNS(*)
    INTO NAME column_name VALUE cell
)
SELECT column_name, ordinal_position, data_type, ordinal_position > 1 AS is_nullable,
    if(data_type = 'string', 50, NULL) AS declared_length,
    (SELECT count(*) FROM dim_customers) - count(cell) AS null_values,
    if(data_type = 'string', max(length(cell)), NULL)::INT AS longest_value
FROM declared LEFT JOIN filled USING (column_name)
GROUP BY column_name, ordinal_position, data_type
