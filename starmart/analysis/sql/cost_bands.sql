SELECT ['Below 100', '100-500', '500-1000', 'Above 1000']
        [1 + (cost >= 100)::INT + (cost > 500)::INT + (cost > 1000)::INT] AS cost_range,
    count(*) AS total_products
FROM dim_products GROUP BY ALL
