WITH lines AS (
    SELECT customer_key, month_start, sales_amount,
        min(month_start) OVER (PARTITION BY customer_key) AS cohort_month
    FROM star_lines WHERE customer_key NOTNULL AND order_date NOTNULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_key) AS active_customers, active_customers / cohort_size AS retention,
    sum(sales_amount)::BIGINT AS total_sales
FROM lines JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
