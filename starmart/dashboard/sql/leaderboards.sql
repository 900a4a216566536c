WITH entries AS (
    SELECT order_year, shown_country AS country, sales_amount,
        unnest(['products', 'customers']) AS board,
        unnest([product_key, customer_key]) AS entity_key,
        unnest([product_name, concat(first_name, ' ', last_name)]) AS entity_name
    FROM star_lines WHERE order_date NOTNULL
)
SELECT order_year, country, board,
    row_number() OVER (
        PARTITION BY order_year, country, board
        ORDER BY sum(sales_amount) DESC NULLS LAST, entity_key
    )::INT AS position,
    entity_key, entity_name, sum(sales_amount)::BIGINT AS total_sales
FROM entries WHERE entity_key NOTNULL
GROUP BY order_year, country, board, entity_key, entity_name QUALIFY position <= 10
