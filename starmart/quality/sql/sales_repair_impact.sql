WITH lines AS (
    SELECT *, [sls_order_dt, sls_ship_dt, sls_due_dt] AS numbers,
        [if(n BETWEEN 10000000 AND 99999999, try_strptime(n::VARCHAR, '%Y%m%d'), NULL)
            FOR n IN numbers] AS days,
        coalesce(sls_quantity * abs(sls_price::BIGINT), if(sls_sales > 0, sls_sales, NULL))
            AS sales,
        if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS price
    FROM crm_sales_details
)
SELECT date_trunc('month', days[1])::DATE AS month_start, count(*) AS line_count,
    count(*) FILTER (list_count(days) < list_count(numbers)) AS dates_nulled,
    count(*) FILTER (sales IS DISTINCT FROM sls_sales) AS sales_changed,
    count(*) FILTER (price IS DISTINCT FROM sls_price) AS price_changed,
    count(*) FILTER (
        coalesce(least(sales, sls_quantity, price) < 1 OR sales <> sls_quantity * price, true)
    ) AS still_inconsistent,
    sum(sls_sales)::BIGINT AS raw_sales, sum(sales)::BIGINT AS clean_sales
FROM lines GROUP BY ALL
