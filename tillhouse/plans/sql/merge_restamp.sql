WITH last_accepted AS (
    SELECT *, min(delivery) OVER (PARTITION BY id) AS first_delivery
    FROM customer_versions
    QUALIFY delivery = max(delivery) OVER (PARTITION BY id)
)
SELECT row_number() OVER (ORDER BY first_delivery, id) AS customer_key,
    id, customer_first_name, customer_middle_name, customer_last_name, customer_address,
    true AS active_flag, extracted_at AS created_at, extracted_at AS updated_at
FROM last_accepted
