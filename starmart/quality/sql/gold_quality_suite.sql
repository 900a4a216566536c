WITH figures AS (
    SELECT
        (SELECT count(*) FROM (SELECT 1 FROM dim_customers GROUP BY customer_key
            HAVING count(*) > 1))
            AS duplicate_customer_keys,
        (SELECT count(*) FROM (SELECT 1 FROM dim_products GROUP BY product_key HAVING count(*) > 1))
            AS duplicate_product_keys,
        (SELECT count(*) FROM check_business_keys WHERE check_name LIKE '%customer_id')
            AS duplicate_customer_ids,
        (SELECT count(*) FROM check_business_keys WHERE check_name LIKE '%product_number')
            AS duplicate_product_numbers,
        (SELECT count(*) FROM fact_sales ANTI JOIN dim_customers USING (customer_key))
            AS lines_without_customer,
        (SELECT count(*) FROM fact_sales ANTI JOIN dim_products USING (product_key))
            AS lines_without_product,
        (SELECT count(order_date) FROM fact_sales ANTI JOIN dim_date ON order_date = full_date)
            AS lines_without_calendar_row,
        (SELECT count(*) FROM check_encoding WHERE garbled) AS garbled_names,
        (SELECT count(*) FROM silver_sales) AS silver_rows,
        (SELECT count(*) FROM dim_customers) AS dim_customers_rows,
        (SELECT count(*) FROM dim_products) AS dim_products_rows,
        (SELECT count(*) FROM fact_sales) AS fact_sales_rows,
        (SELECT count(*) FROM dim_date) AS dim_date_rows,
        (SELECT coalesce(sum(sls_sales), 0)::BIGINT FROM silver_sales) AS silver_total_sales,
        (SELECT coalesce(sum(sales_amount), 0)::BIGINT FROM fact_sales) AS gold_total_sales
), compared AS (
    SELECT *, fact_sales_rows - silver_rows AS row_diff,
        gold_total_sales - silver_total_sales AS sales_diff
    FROM figures
)
SELECT *, if(regexp_matches(check_name, '_(rows|total_sales)$'), NULL, observed = 0) AS passed
FROM (UNPIVOT compared ON COLUMNS(*) INTO NAME check_name VALUE observed)
