SELECT measure, label, figure::DOUBLE AS figure
FROM (
    SELECT unnest(['Total Sales', 'Total Orders', 'Total Customers', 'Avg Order Value']),
        NULL::VARCHAR,
        unnest([sum(sales_amount), count(DISTINCT [order_number]), count(DISTINCT [customer_key]),
            sum(sales_amount) / count(DISTINCT [order_number])])
    FROM fact_sales
    UNION ALL SELECT 'Repeat Customers', NULL, count(*) FROM customer_lifetime
    WHERE lifetime_orders > 1
    UNION ALL SELECT 'Products Sold', NULL, count(DISTINCT product_key) FROM fact_sales
    UNION ALL SELECT 'Products Without Sales', NULL, count(*) FROM unsold_products
    UNION ALL SELECT 'Sales by Year', order_year::VARCHAR, total_sales FROM yearly_sales_trend
    UNION ALL SELECT 'Sales YoY', order_year::VARCHAR, sales_yoy FROM yearly_sales_trend
    WHERE sales_yoy NOTNULL
    UNION ALL SELECT 'Sales by Category', category, total_sales FROM category_share
    UNION ALL SELECT 'Customers by Segment', customer_segment, count(*) FROM customer_lifetime
    GROUP BY customer_segment
) figures(measure, label, figure)
