SELECT first_order_year, count(*) AS new_customers, sum(lifetime_sales)::BIGINT AS lifetime_sales
FROM customer_lifetime WHERE first_order_year NOTNULL GROUP BY ALL
