SELECT customer_key, first_name, last_name, sum(sales_amount)::BIGINT AS total_revenue
FROM star_lines GROUP BY ALL
