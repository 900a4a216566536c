WITH entries AS (
    SELECT sales_amount,
        unnest(['category', 'product_line', 'country', 'age_group', 'gender_marital_status'])
            AS attribute,
        unnest([category, replace(product_line, 'n/a', 'Unknown'), country, age_group, gender])
            AS attribute_value,
        unnest([NULL, NULL, NULL, NULL, marital_status]) AS second_value
    FROM fact_sales
    LEFT JOIN dim_products USING (product_key)
    LEFT JOIN customer_lifetime USING (customer_key)
)
SELECT attribute, attribute_value, second_value, sum(sales_amount)::BIGINT AS total_sales,
    total_sales / (SELECT nullif(sum(sales_amount), 0) FROM fact_sales) AS share_of_total
FROM entries GROUP BY attribute, attribute_value, second_value
