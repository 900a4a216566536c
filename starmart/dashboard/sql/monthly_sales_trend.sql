SELECT month AS month_start, sum(sales_amount)::BIGINT AS total_sales,
    count(DISTINCT [order_number]) FILTER (order_date NOTNULL) AS total_orders,
    total_sales / nullif(total_orders, 0) AS avg_order_value,
    sum(total_sales) OVER (PARTITION BY year(month) ORDER BY month)::BIGINT AS sales_ytd,
    sum(total_sales) OVER (ORDER BY month)::BIGINT AS cumulative_sales
FROM all_months LEFT JOIN star_lines ON month = star_lines.month_start GROUP BY month
