SELECT report, segment, count(*) AS members, sum(sales)::BIGINT AS total_sales,
    avg(monthly) AS avg_monthly_value
FROM (
    SELECT 'customers', unnest([customer_segment, 'All']), total_sales, avg_monthly_spend
    FROM report_customers
    UNION ALL SELECT 'products', unnest([product_segment, 'All']), total_sales, avg_monthly_revenue
    FROM report_products
) members(report, segment, sales, monthly)
GROUP BY ALL
