WITH pairs AS (
    SELECT 'customers' AS report, m.customer_key AS entity_key, r.customer_key NOTNULL AS in_report,
        r.total_sales AS report_sales, m.lifetime_sales AS model_sales,
        r.total_orders AS report_orders, m.lifetime_orders AS model_orders,
        r.customer_segment AS report_segment, m.customer_segment AS model_segment
    FROM customer_lifetime m LEFT JOIN report_customers r ON m.customer_key = r.customer_key
    UNION ALL
    SELECT 'products', m.product_key, r.product_key NOTNULL, r.total_sales, m.total_sales,
        NULL, NULL, NULL, NULL
    FROM product_economics m LEFT JOIN report_products r ON m.product_key = r.product_key
), keyed AS (
    SELECT unnest(['customers', 'products']) AS report,
        unnest([customer_key, product_key]) AS entity_key, order_date, sales_amount
    FROM fact_sales
)
SELECT pairs.*, count(*) FILTER (order_date ISNULL) AS undated_lines,
    coalesce(sum(sales_amount) FILTER (order_date ISNULL), 0)::BIGINT AS undated_sales
FROM pairs JOIN keyed USING (report, entity_key)
WHERE NOT in_report OR report_sales IS DISTINCT FROM model_sales
    OR report_orders IS DISTINCT FROM model_orders OR report_segment IS DISTINCT FROM model_segment
GROUP BY ALL
