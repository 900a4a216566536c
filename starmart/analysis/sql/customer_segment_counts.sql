WITH buyers AS (
    SELECT customer_key, sum(sales_amount) AS sales,
        date_diff('month', min(order_date), max(order_date)) AS span
    FROM fact_sales GROUP BY ALL
)
SELECT if(span >= 12 AND sales NOTNULL, if(sales > 5000, 'VIP', 'Regular'), 'New')
    AS customer_segment, count(customer_key) AS total_customers
FROM buyers GROUP BY ALL
