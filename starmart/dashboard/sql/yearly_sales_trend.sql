WITH years AS (
    SELECT order_year, sum(sales_amount)::BIGINT AS total_sales,
        count(DISTINCT [order_number]) AS total_orders,
        total_sales / total_orders AS avg_order_value,
        count(*) / total_orders AS lines_per_order,
        coalesce(order_year > (SELECT year(min(order_date) - 1) FROM fact_sales)
            AND order_year < (SELECT year(max(order_date) + 1) FROM fact_sales), false)
                AS is_complete
    FROM star_lines GROUP BY order_year
)
SELECT this.*,
    (coalesce(this.total_sales, 0) - past.total_sales) / nullif(past.total_sales, 0) AS sales_yoy
FROM years this LEFT JOIN years past
    ON past.order_year = this.order_year - 1 AND past.is_complete AND this.is_complete
