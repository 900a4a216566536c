WITH sold AS (
    SELECT category, month_start AS sold_in, sum(sales_amount) AS sales
    FROM star_lines WHERE order_date NOTNULL GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(month) FROM all_months)) AS month FROM sold
)
SELECT category, month AS month_start,
    (sum(sales) FILTER (sold_in = month))::BIGINT AS total_sales,
    (sum(sales) FILTER (sold_in BETWEEN date_trunc('year', month) AND month))::BIGINT AS sales_ytd,
    (sum(sales) FILTER (sold_in <= month))::BIGINT AS cumulative_sales,
    (sum(sales) FILTER (sold_in = month - INTERVAL 1 MONTH))::BIGINT AS sales_prev_month,
    (sum(sales) FILTER (sold_in = month - INTERVAL 1 YEAR))::BIGINT AS sales_last_year,
    (coalesce(total_sales, 0) - sales_prev_month) / nullif(sales_prev_month, 0) AS sales_mom,
    (coalesce(total_sales, 0) - sales_last_year) / nullif(sales_last_year, 0) AS sales_yoy
FROM grid GROUP BY category, month
