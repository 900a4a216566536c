-- Each customer's name, and their age and age group on the day of the last order.
WITH dated AS (
    SELECT *, year(as_of) - year(birthdate) AS years
    FROM (SELECT *, (SELECT max(order_date) FROM fact_sales) AS as_of FROM dim_customers)
)
SELECT customer_key, concat(first_name, ' ', last_name) AS name,
    (years - (birthdate + to_years(years::INT) > as_of)::INT)::INT AS age,
    if(age ISNULL, 'n/a',
        ['Under 20', '20-29', '30-39', '40-49', '50 and above'][least(greatest(age // 10, 1), 5)]
    ) AS age_group
FROM dated
