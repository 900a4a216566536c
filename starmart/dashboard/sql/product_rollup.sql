SELECT (3 - grouping(category) - grouping(subcategory) - grouping(product_name))::INT AS depth,
    category, subcategory, product_name, sum(sales_amount)::BIGINT AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    total_sales / (SELECT nullif(sum(sales_amount), 0) FROM fact_sales) AS share_of_total
FROM star_lines GROUP BY ROLLUP (category, subcategory, product_name) HAVING count(*) > 0
