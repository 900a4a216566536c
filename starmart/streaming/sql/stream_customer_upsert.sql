FROM silver_customers
