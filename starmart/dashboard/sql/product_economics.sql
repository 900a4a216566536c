SELECT product_key, product_name, category, sum(sales_amount)::BIGINT AS total_sales,
    sum(quantity)::BIGINT AS total_quantity, sum(quantity::BIGINT * cost)::BIGINT AS total_cost,
    if(total_sales ISNULL AND total_cost ISNULL, NULL,
        coalesce(total_sales, 0) - coalesce(total_cost, 0)) AS gross_profit,
    total_sales / nullif(total_quantity, 0) AS avg_selling_price,
    gross_profit / nullif(total_sales, 0) AS profit_margin
FROM star_lines WHERE product_key NOTNULL GROUP BY product_key, product_name, category
