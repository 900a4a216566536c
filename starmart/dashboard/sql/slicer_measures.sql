SELECT grouping(order_year) = 1 AS all_years, grouping(category) = 1 AS all_categories,
    grouping(shown_country) = 1 AS all_countries, order_year, category, shown_country AS country,
    sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
    sum(quantity::BIGINT * cost)::BIGINT AS total_cost,
    count(DISTINCT [order_number]) AS total_orders,
    count(DISTINCT [customer_key]) AS total_customers,
    if(total_sales ISNULL AND total_cost ISNULL, NULL,
        coalesce(total_sales, 0) - coalesce(total_cost, 0)) AS gross_profit,
    total_sales / total_orders AS avg_order_value,
    total_sales / nullif(total_quantity, 0) AS avg_selling_price,
    total_sales / total_customers AS avg_sales_per_customer,
    gross_profit / nullif(total_sales, 0) AS profit_margin,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM star_lines GROUP BY CUBE (order_year, category, shown_country) HAVING count(*) > 0
