WITH bought AS (
    SELECT customer_key, max(order_date) AS latest, count(DISTINCT order_number) AS orders,
        sum(sales_amount) AS sales, sum(quantity) AS units, count(DISTINCT product_key) AS products,
        date_diff('month', min(order_date), latest) AS span, greatest(span, 1) AS months
    FROM fact_sales WHERE order_date NOTNULL GROUP BY customer_key
)
SELECT customer_key, customer_number, name AS customer_name, age, age_group,
    if(span >= 12 AND sales NOTNULL, if(sales > 5000, 'VIP', 'Regular'), 'New') AS customer_segment,
    latest AS last_order_date,
    date_diff('month', latest, (SELECT max(order_date) FROM fact_sales))::INT AS recency_in_months,
    orders AS total_orders, sales::BIGINT AS total_sales, units::BIGINT AS total_quantity,
    products AS total_products, span::INT AS lifespan,
    (sign(sales) * ((200 * abs(sales) + orders) // nullif(2 * orders, 0)) * 0.01)::DECIMAL(18, 2)
        AS avg_order_value,
    (sign(sales) * ((200 * abs(sales) + months) // (2 * months)) * 0.01)::DECIMAL(18, 2)
        AS avg_monthly_spend
FROM bought JOIN dim_customers USING (customer_key) JOIN customer_ages USING (customer_key)
