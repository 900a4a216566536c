SELECT date_trunc('month', day)::DATE AS month_start, sum(ordered)::BIGINT AS ordered_sales,
    sum(shipped)::BIGINT AS shipped_sales, sum(due)::BIGINT AS due_sales
FROM (
    SELECT order_date AS day, sales_amount AS ordered FROM fact_sales
    UNION ALL BY NAME SELECT shipping_date AS day, sales_amount AS shipped FROM fact_sales
    UNION ALL BY NAME SELECT due_date AS day, sales_amount AS due FROM fact_sales
)
GROUP BY ALL
