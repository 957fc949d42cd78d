SELECT id, customer_first_name, customer_middle_name, customer_last_name, customer_address,
    extracted_at AS last_extracted_at
FROM (FROM retail_customer UNION ALL BY NAME FROM customer_delta)
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY extracted_at DESC NULLS LAST, customer_first_name DESC NULLS LAST,
        customer_middle_name DESC NULLS LAST, customer_last_name DESC NULLS LAST,
        customer_address DESC NULLS LAST
)
