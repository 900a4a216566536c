SELECT *, count(*) AS total_customers,
    total_customers / (SELECT count(*) FROM dim_customers) AS share_of_customers
FROM (
    SELECT unnest(['customer_segment', 'age_group', 'country', 'lifetime_orders']) AS attribute,
        unnest([customer_segment, age_group, country, lifetime_orders::VARCHAR]) AS attribute_value
    FROM customer_lifetime
)
GROUP BY attribute, attribute_value
