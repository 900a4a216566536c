SELECT product_key, product_number, product_name, category, subcategory, cost, start_date
FROM dim_products ANTI JOIN fact_sales USING (product_key)
