SELECT order_year, COLUMNS('^sales_')::BIGINT
FROM (
    PIVOT (
        SELECT order_year, 'sales_' || lower(strftime(order_date, '%b')) AS cell, sales_amount
        FROM star_lines WHERE order_date NOTNULL
    )
    ON cell IN ('sales_jan', 'sales_feb', 'sales_mar', 'sales_apr', 'sales_may', 'sales_jun',
        'sales_jul', 'sales_aug', 'sales_sep', 'sales_oct', 'sales_nov', 'sales_dec')
    USING sum(sales_amount) GROUP BY order_year
)
