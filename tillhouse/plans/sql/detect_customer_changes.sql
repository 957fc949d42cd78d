WITH compared AS (
    SELECT id, extracted_at, delivery, lag(id) OVER earlier IS NULL AS is_new,
        concat_ws(
            ',',
            CASE WHEN customer_first_name IS DISTINCT FROM lag(customer_first_name) OVER earlier
                THEN 'customer_first_name' END,
            CASE WHEN customer_middle_name IS DISTINCT FROM lag(customer_middle_name) OVER earlier
                THEN 'customer_middle_name' END,
            CASE WHEN customer_last_name IS DISTINCT FROM lag(customer_last_name) OVER earlier
                THEN 'customer_last_name' END,
            CASE WHEN customer_address IS DISTINCT FROM lag(customer_address) OVER earlier
                THEN 'customer_address' END
        ) AS differing
    FROM customer_versions
    WINDOW earlier AS (PARTITION BY id ORDER BY delivery)
)
SELECT id, extracted_at,
    CASE WHEN is_new THEN 'new' WHEN differing <> '' THEN 'changed' ELSE 'unchanged' END
        AS change_type,
    if(is_new, NULL, nullif(differing, '')) AS changed_columns
FROM compared WHERE delivery > 0
