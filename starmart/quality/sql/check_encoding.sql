SELECT customer_key, customer_id, first_name, last_name,
    contains(concat(first_name, last_name), '├') AS garbled, customer_id = 11120 AS spot_check
FROM dim_customers WHERE garbled OR spot_check
