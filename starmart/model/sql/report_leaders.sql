SELECT report,
    row_number() OVER (PARTITION BY report ORDER BY total_sales DESC NULLS LAST, entity_key)::INT
        AS position,
    * EXCLUDE (report)
FROM (
    SELECT 'customers' AS report, customer_key AS entity_key, customer_name AS entity_name,
        customer_segment AS segment, total_orders, total_sales, recency_in_months
    FROM report_customers
    UNION ALL SELECT 'products', product_key, product_name, product_segment, total_orders,
        total_sales, recency_in_months
    FROM report_products
)
QUALIFY position <= 10
