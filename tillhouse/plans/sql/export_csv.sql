SELECT id,
    nullif(customer_first_name, '') AS customer_first_name,
    nullif(customer_middle_name, '') AS customer_middle_name,
    nullif(customer_last_name, '') AS customer_last_name,
    nullif(customer_address, '') AS customer_address
FROM retail_customer
