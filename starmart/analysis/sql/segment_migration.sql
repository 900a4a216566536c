WITH years AS (
    SELECT unnest(generate_series(min(order_year), max(order_year)))::INT AS calendar_year
    FROM star_lines
), standings AS (
    SELECT calendar_year, customer_key, sum(sales_amount) AS sales,
        if(date_diff('month', min(order_date), max(order_date)) >= 12 AND sales NOTNULL,
            if(sales > 5000, 'VIP', 'Regular'), 'New') AS segment
    FROM years JOIN star_lines ON order_year <= calendar_year
    WHERE customer_key NOTNULL GROUP BY calendar_year, customer_key
)
SELECT *, count(*) AS total_customers
FROM (
    SELECT calendar_year,
        lag(segment) OVER (PARTITION BY customer_key ORDER BY calendar_year) AS previous_segment,
        segment
    FROM standings
)
GROUP BY ALL
