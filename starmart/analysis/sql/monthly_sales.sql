SELECT month_start, order_year, month(month_start)::INT AS order_month,
    strftime(month_start, '%Y-%b') AS month_label, sum(sales_amount)::BIGINT AS total_sales,
    count(DISTINCT customer_key) AS total_customers, sum(quantity)::BIGINT AS total_quantity
FROM star_lines WHERE order_date NOTNULL GROUP BY ALL
