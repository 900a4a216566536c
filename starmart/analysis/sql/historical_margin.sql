WITH histories AS (
    SELECT upper(rtrim(prd_key, ' ')) AS product,
        list({start: prd_start_dt, cost: prd_cost::BIGINT}
            ORDER BY prd_start_dt, prd_id NULLS FIRST, prd_cost) AS versions
    FROM silver_products WHERE prd_start_dt NOTNULL GROUP BY ALL
), lines AS (
    SELECT *, [v.cost FOR v IN versions IF v.start <= sls_order_dt][-1] AS cost_then,
        if(cost_then NOTNULL, versions[-1].cost, NULL) AS cost_now
    FROM silver_sales LEFT JOIN histories ON product = upper(rtrim(sls_prd_key, ' '))
    WHERE sls_order_dt NOTNULL
)
SELECT date_trunc('month', sls_order_dt)::DATE AS month_start, count(*) AS line_count,
    count(*) - count(cost_then) AS uncosted_lines,
    (sum(sls_sales) FILTER (cost_then NOTNULL))::BIGINT AS costed_sales,
    sum(sls_quantity * cost_then)::BIGINT AS historical_cost,
    sum(sls_quantity * cost_now)::BIGINT AS latest_cost,
    (costed_sales - historical_cost) / nullif(costed_sales, 0) AS historical_margin,
    (costed_sales - latest_cost) / nullif(costed_sales, 0) AS latest_margin
FROM lines GROUP BY month_start
