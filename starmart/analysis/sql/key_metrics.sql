SELECT name AS measure_name, figure::BIGINT AS measure_value
FROM (
    SELECT
        unnest(['Total Sales', 'Total Quantity', 'Average Price', 'Order Lines', 'Total Orders',
            'Ordering Customers']) AS name,
        unnest([sum(sales_amount), sum(quantity), sum(price) // nullif(count(price), 0),
            count(order_number), count(DISTINCT order_number), count(DISTINCT customer_key)])
                AS figure
    FROM fact_sales
    UNION ALL SELECT unnest(['Total Products', 'Named Products']),
        unnest([count(DISTINCT product_name), count(product_name)])
    FROM dim_products
    UNION ALL SELECT 'Total Customers', count(*) FROM dim_customers
)
