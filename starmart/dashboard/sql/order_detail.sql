SELECT order_number, order_date, customer_key, name AS customer_name, shown_country AS country,
    product_key, product_name, category, subcategory, quantity, price, sales_amount
FROM star_lines LEFT JOIN customer_ages USING (customer_key)
