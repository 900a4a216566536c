SELECT *, rank() OVER (ORDER BY total_revenue DESC NULLS LAST)::INT AS rank_products
FROM revenue_by_product_name QUALIFY rank_products <= 5
