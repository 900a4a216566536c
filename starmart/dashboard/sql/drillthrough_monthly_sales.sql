SELECT entity, entity_key, month_start, sum(sales_amount)::BIGINT AS total_sales,
    count(DISTINCT [order_number]) AS total_orders, count(*) AS line_count
FROM (
    SELECT *, unnest(['customer', 'product']) AS entity,
        unnest([customer_key, product_key]) AS entity_key
    FROM star_lines
)
WHERE entity_key NOTNULL GROUP BY ALL
