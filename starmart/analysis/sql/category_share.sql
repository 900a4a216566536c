WITH totals AS (
    SELECT category, sum(sales_amount) AS part, sum(part) OVER () AS whole
    FROM star_lines GROUP BY category
)
SELECT category, part::BIGINT AS total_sales, whole::BIGINT AS overall_sales,
    sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0)) / 100
        AS percentage_of_total
FROM totals
