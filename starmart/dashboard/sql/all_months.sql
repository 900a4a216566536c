-- Every month from that of the first order to that of the last.
SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month
FROM star_lines
