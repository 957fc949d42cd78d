WITH customers AS (
    SELECT *, row_number() OVER (ORDER BY delivery, id) AS customer_key
    FROM (FROM customer_versions QUALIFY delivery = min(delivery) OVER (PARTITION BY id))
)
SELECT f.id, f.customer_id, c.customer_key, c.extracted_at AS resolved_at
FROM known_sales f LEFT JOIN customers c ON c.id = f.customer_id
WHERE f.customer_id IS NOT NULL AND c.delivery IS DISTINCT FROM 0
