WITH years AS (
    SELECT order_year, sum(sales_amount) AS sales, sum(price) // nullif(count(price), 0) AS price
    FROM star_lines WHERE order_date NOTNULL GROUP BY order_year
)
SELECT make_date(this.order_year, 1, 1) AS order_date, this.sales::BIGINT AS total_sales,
    sum(past.sales)::BIGINT AS running_total_sales,
    (sum(past.price) // nullif(count(past.price), 0))::BIGINT AS moving_average_price
FROM years this JOIN years past ON past.order_year <= this.order_year GROUP BY ALL
