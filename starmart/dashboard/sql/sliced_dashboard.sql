WITH market AS (
    FROM star_lines
    WHERE country IN ('Germany', 'United States') AND category IN ('Cycles', 'Spares')
), chosen AS (FROM market WHERE order_year = 2024), cards AS (
    SELECT sum(sales_amount) AS total_sales, count(DISTINCT [order_number]) AS total_orders,
        count(DISTINCT [customer_key]) AS total_customers,
        total_sales / nullif(total_orders, 0) AS avg_order_value,
        (SELECT sum(sales_amount) FROM market WHERE order_year = 2023) AS sales_last_year,
        (SELECT count(*) FROM (
            SELECT 1 FROM chosen GROUP BY customer_key HAVING count(DISTINCT order_number) > 1
        )) AS repeat_customers,
        (SELECT count(*) FROM dim_products WHERE category IN ('Cycles', 'Spares')) AS total_products,
        count(DISTINCT product_key) AS products_sold
    FROM chosen
), all_cards AS (
    SELECT *, total_products - products_sold AS products_without_sales,
        (coalesce(total_sales, 0) - sales_last_year) / nullif(sales_last_year, 0) AS sales_yoy
    FROM cards
), grid AS (
    SELECT month_start AS sold_in, sales_amount AS sales,
        unnest((SELECT list(DISTINCT month_start) FROM chosen)) AS month
    FROM market
), months AS (
    SELECT strftime(month, '%Y-%m') AS label,
        sum(sales) FILTER (sold_in = month) AS total_sales,
        sum(sales) FILTER (sold_in BETWEEN DATE '2024-01-01' AND month) AS sales_ytd,
        sum(sales) FILTER (sold_in <= month) AS cumulative_sales,
        sum(sales) FILTER (sold_in = month - INTERVAL 1 MONTH) AS sales_prev_month,
        sum(sales) FILTER (sold_in = month - INTERVAL 1 YEAR) AS sales_last_year,
        (coalesce(total_sales, 0) - sales_prev_month) / nullif(sales_prev_month, 0) AS sales_mom,
        (coalesce(total_sales, 0) - sales_last_year) / nullif(sales_last_year, 0) AS sales_yoy
    FROM grid GROUP BY month
), entries AS (
    SELECT sales_amount, unnest(['category', 'country', 'product_line', 'age_group']) AS visual,
        unnest([category, chosen.country, replace(product_line, 'n/a', 'Unknown'), age_group])
            AS label
    FROM chosen JOIN customer_lifetime USING (customer_key)
), breakdowns AS (
    SELECT visual, label, sum(sales_amount) AS total_sales,
        total_sales / (SELECT nullif(sum(sales_amount), 0) FROM chosen) AS share_of_total
    FROM entries GROUP BY visual, label
)
SELECT 'cards' AS visual, NULL AS label, *
FROM (SELECT COLUMNS(*)::DOUBLE FROM all_cards)
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'month', * FROM (SELECT label, COLUMNS('sales')::DOUBLE FROM months)
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS('sales')))
UNION ALL
FROM (SELECT visual, label, COLUMNS('total')::DOUBLE FROM breakdowns)
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS('total')))
