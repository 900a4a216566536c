SELECT country, sum(quantity)::BIGINT AS total_sold_items FROM star_lines GROUP BY ALL
