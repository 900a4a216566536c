WITH market AS (FROM star_lines WHERE country = 'United States'), cards AS (
    SELECT sum(sales_amount)::BIGINT AS total_sales, count(DISTINCT [order_number]) AS total_orders,
        count(DISTINCT [customer_key]) AS total_customers,
        total_sales / nullif(total_orders, 0) AS avg_order_value,
        (SELECT sum(sales_amount)::BIGINT FROM market WHERE order_year = 2023) AS sales_last_year
    FROM market WHERE order_year = 2024
)
SELECT *, (coalesce(total_sales, 0) - sales_last_year) / nullif(sales_last_year, 0) AS sales_yoy
FROM cards
