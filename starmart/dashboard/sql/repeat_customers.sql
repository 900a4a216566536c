WITH buyers AS (
    SELECT grouping(order_year) = 1 AS all_years, order_year, count(DISTINCT order_number) AS orders
    FROM star_lines WHERE customer_key NOTNULL GROUP BY customer_key, ROLLUP (order_year)
)
SELECT all_years, order_year, count(*) AS total_customers,
    count(*) FILTER (orders > 1) AS repeat_customers,
    repeat_customers / total_customers AS repeat_rate
FROM buyers GROUP BY all_years, order_year
