WITH bought AS (
    SELECT customer_key, min(order_date) AS earliest, max(order_date) AS latest,
        date_diff('month', earliest, latest)::INT AS span, sum(sales_amount)::BIGINT AS sales,
        count(DISTINCT order_number) AS orders
    FROM fact_sales GROUP BY customer_key
)
SELECT customer_key, name AS full_name, if(country = 'n/a', 'Unknown', country) AS country,
    replace(gender, 'n/a', 'Unknown') AS gender,
    replace(marital_status, 'n/a', 'Unknown') AS marital_status,
    earliest AS first_order_date, latest AS last_order_date,
    year(earliest)::INT AS first_order_year,
    span AS lifespan_months, sales AS lifetime_sales, coalesce(orders, 0) AS lifetime_orders,
    if(span >= 12 AND sales NOTNULL, if(sales > 5000, 'VIP', 'Regular'), 'New') AS customer_segment,
    age, replace(age_group, 'n/a', 'Unknown') AS age_group,
    ['No orders', '1 order', '2 orders', '3 orders', '4+ orders'][1 + least(lifetime_orders, 4)]
        AS orders_bucket
FROM dim_customers JOIN customer_ages USING (customer_key) LEFT JOIN bought USING (customer_key)
