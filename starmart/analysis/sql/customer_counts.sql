SELECT *, count(*) AS total_customers
FROM (
    SELECT unnest(['country', 'gender']) AS attribute, unnest([country, gender]) AS attribute_value
    FROM dim_customers
)
GROUP BY ALL
