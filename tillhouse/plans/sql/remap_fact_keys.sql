WITH reloaded AS (
    SELECT id, row_number() OVER (ORDER BY id) AS customer_key FROM customer_versions GROUP BY id
)
SELECT f.id, f.customer_id, o.customer_key AS old_customer_key, r.customer_key
FROM known_sales f
LEFT JOIN loaded_customer o ON o.id = f.customer_id
LEFT JOIN reloaded r ON r.id = f.customer_id
