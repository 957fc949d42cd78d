WITH opening AS (
    SELECT *,
        (customer_first_name, customer_middle_name, customer_last_name, customer_address) AS details
    FROM customer_versions
    QUALIFY lag(id) OVER (PARTITION BY id ORDER BY delivery) IS NULL
        OR details IS DISTINCT FROM lag(details) OVER (PARTITION BY id ORDER BY delivery)
)
SELECT id, customer_first_name, customer_middle_name, customer_last_name, customer_address,
    (row_number() OVER in_order)::INTEGER AS version_no, extracted_at AS valid_from,
    lead(extracted_at) OVER in_order AS valid_to, lead(id) OVER in_order IS NULL AS active_flag
FROM opening
WINDOW in_order AS (PARTITION BY id ORDER BY delivery)
