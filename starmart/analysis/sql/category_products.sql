SELECT category, count(*) AS total_products, (sum(cost) // count(*))::BIGINT AS avg_cost
FROM dim_products GROUP BY ALL
