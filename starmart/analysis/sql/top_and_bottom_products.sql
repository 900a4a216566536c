SELECT 'top' AS ranking,
    row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST)::INT
        AS position, *
FROM revenue_by_product_name QUALIFY position <= 5
UNION ALL SELECT 'bottom',
    row_number() OVER (ORDER BY total_revenue NULLS FIRST, product_name NULLS FIRST)::INT
        AS position, *
FROM revenue_by_product_name QUALIFY position <= 5
