WITH complete AS (SELECT order_year FROM yearly_sales_trend WHERE is_complete), yearly AS (
    SELECT order_year, category, product_key,
        coalesce(sum(sales_amount), 0) AS sales, coalesce(sum(quantity), 0) AS units
    FROM star_lines WHERE order_year NOTNULL AND product_key NOTNULL GROUP BY ALL
), paired AS (
    SELECT coalesce(b.order_year, a.order_year + 1) AS year,
        coalesce(b.category, a.category) AS category,
        coalesce(a.sales, 0) AS sales_a, coalesce(b.sales, 0) AS sales_b,
        a.units AS units_a, b.units AS units_b, (a.units > 0 AND b.units > 0) IS TRUE AS stays
    FROM yearly a FULL JOIN yearly b
        ON a.product_key = b.product_key AND a.order_year + 1 = b.order_year
)
SELECT year AS order_year, category,
    sum(sales_a)::BIGINT AS previous_sales, sum(sales_b)::BIGINT AS total_sales,
    sum(if(stays, 0, sales_b))::BIGINT AS gained_sales,
    sum(if(stays, 0, sales_a))::BIGINT AS lost_sales,
    sum(units_b) FILTER (stays) / sum(units_a) FILTER (stays) AS volume_index,
    sum(units_b * sales_a / units_a) FILTER (stays)
        / nullif(sum(sales_a) FILTER (stays), 0) / volume_index AS mix_index,
    sum(sales_b) FILTER (stays)
        / nullif(sum(units_b * sales_a / units_a) FILTER (stays), 0) AS price_index
FROM paired WHERE year IN (FROM complete) AND year - 1 IN (FROM complete) GROUP BY year, category
