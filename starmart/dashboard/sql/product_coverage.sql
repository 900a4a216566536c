SELECT grouping(category) = 1 AS all_categories, category, count(*) AS total_products,
    count(sold.product_key) AS products_sold,
    total_products - products_sold AS products_without_sales
FROM dim_products LEFT JOIN (SELECT DISTINCT product_key FROM fact_sales) sold USING (product_key)
GROUP BY ROLLUP (category) HAVING total_products > 0
