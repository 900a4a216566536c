WITH span AS (
    SELECT min(year(day)) AS low, max(year(day)) AS high
    FROM (SELECT unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS day FROM silver_sales)
), days AS (
    SELECT unnest(range(make_date(low, 1, 1), make_date(high + 1, 1, 1), INTERVAL 1 DAY))::DATE AS d
    FROM span
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS calendar_year,
    quarter(d)::INT AS calendar_quarter, month(d)::INT AS month_number,
    strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_short,
    strftime(d, '%Y-%m') AS year_month, day(d)::INT AS day_of_month,
    isodow(d)::INT AS weekday_number, strftime(d, '%A') AS weekday_name, isodow(d) > 5 AS is_weekend
FROM days
