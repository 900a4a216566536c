SELECT min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
    date_diff('month', first_order_date, last_order_date)::INT AS order_range_months,
    min(birthdate) AS oldest_birthdate, (2026 - year(oldest_birthdate))::INT AS oldest_age,
    max(birthdate) AS youngest_birthdate, (2026 - year(youngest_birthdate))::INT AS youngest_age
FROM (SELECT sls_order_dt FROM silver_sales UNION ALL BY NAME SELECT birthdate FROM dim_customers)
