SELECT category, subcategory, sum(sales_amount)::BIGINT AS total_sales,
    sum(total_sales) OVER ()::BIGINT AS selection_sales,
    total_sales / nullif(selection_sales, 0) AS share_of_selection
FROM star_lines
WHERE order_year = 2024 AND country IN ('Germany', 'United States')
    AND product_line IN ('Road', 'Mountain') AND maintenance = 'Yes'
GROUP BY category, subcategory
