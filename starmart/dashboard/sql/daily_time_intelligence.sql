WITH dated AS (
    SELECT shown_country AS country, order_date AS full_date, sales_amount
    FROM star_lines WHERE order_date NOTNULL
), grid AS (
    SELECT country, unnest((
        SELECT generate_series(min(full_date), max(full_date), INTERVAL 1 DAY) FROM dated
    ))::DATE AS full_date
    FROM (SELECT DISTINCT country FROM dated)
), days AS (
    SELECT country, full_date, sum(sales_amount)::BIGINT AS total_sales,
        sum(total_sales) OVER (PARTITION BY country, year(full_date) ORDER BY full_date)::BIGINT
            AS sales_ytd,
        sum(total_sales) OVER (PARTITION BY country ORDER BY full_date)::BIGINT AS cumulative_sales
    FROM (FROM dated UNION ALL BY NAME FROM grid) GROUP BY country, full_date
)
SELECT this.*, past.total_sales AS sales_last_year, past.sales_ytd AS sales_ytd_last_year
FROM days this LEFT JOIN days past ON past.country IS NOT DISTINCT FROM this.country
    AND past.full_date = (this.full_date - INTERVAL 1 YEAR)::DATE
