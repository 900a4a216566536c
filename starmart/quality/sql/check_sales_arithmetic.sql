SELECT sls_sales, sls_quantity, sls_price, count(*) AS line_count
FROM checked_amounts WHERE inconsistent GROUP BY ALL
