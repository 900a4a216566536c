SELECT layer AS table_schema, table_name, 'BASE TABLE' AS table_type, row_count
FROM stored_row_counts
UNION ALL SELECT 'report', 'customers', 'VIEW', count(*) FROM report_customers
UNION ALL SELECT 'report', 'products', 'VIEW', count(*) FROM report_products
