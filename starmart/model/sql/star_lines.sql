-- Every fact row with all columns of both dimensions, its periods and its country's chart label.
SELECT *, year(order_date)::INT AS order_year, date_trunc('month', order_date)::DATE AS month_start,
    if(country = 'n/a', 'Unknown', country) AS shown_country
FROM fact_sales
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_products USING (product_key)
