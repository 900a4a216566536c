WITH sold AS (
    SELECT product_key, max(order_date) AS latest, count(DISTINCT order_number) AS orders,
        sum(sales_amount) AS sales, sum(quantity) AS units, count(DISTINCT customer_key) AS buyers,
        favg(sales_amount / nullif(quantity, 0)) AS price,
        date_diff('month', min(order_date), latest) AS span, greatest(span, 1) AS months
    FROM fact_sales WHERE order_date NOTNULL GROUP BY product_key
)
SELECT product_key, product_name, category, subcategory, cost, latest AS last_sale_date,
    date_diff('month', latest, (SELECT max(order_date) FROM fact_sales))::INT AS recency_in_months,
    if(sales >= 10000, if(sales > 50000, 'High-Performer', 'Mid-Range'), 'Low-Performer')
        AS product_segment,
    span::INT AS lifespan, orders AS total_orders, sales::BIGINT AS total_sales,
    units::BIGINT AS total_quantity, buyers AS total_customers,
    round(price::DECIMAL(28, 8), 1)::DOUBLE AS avg_selling_price,
    (sign(sales) * ((200 * abs(sales) + orders) // nullif(2 * orders, 0)) * 0.01)::DECIMAL(18, 2)
        AS avg_order_revenue,
    (sign(sales) * ((200 * abs(sales) + months) // (2 * months)) * 0.01)::DECIMAL(18, 2)
        AS avg_monthly_revenue
FROM sold JOIN dim_products USING (product_key)
