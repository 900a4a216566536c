WITH years AS (
    SELECT order_year, product_name, sum(sales_amount)::BIGINT AS sales,
        (sum(sales) OVER product // nullif(count(sales) OVER product, 0))::BIGINT AS mean,
        lag(sales) OVER (product ORDER BY order_year) AS earlier
    FROM star_lines WHERE order_date NOTNULL GROUP BY order_year, product_name
    WINDOW product AS (PARTITION BY product_name)
)
SELECT order_year, product_name, sales AS current_sales, mean AS avg_sales,
    sales - mean AS diff_avg,
    ['Below Avg', 'Avg', 'Above Avg'][2 + coalesce(sign(diff_avg), 0)] AS avg_change,
    earlier AS py_sales, sales - earlier AS diff_py,
    ['Decrease', 'No Change', 'Increase'][2 + coalesce(sign(diff_py), 0)] AS py_change
FROM years
