WITH products AS (
    SELECT *, row_number() OVER (ORDER BY delivery, id) AS product_key
    FROM (
        FROM product_versions WHERE subcategory_id IN (SELECT id FROM loaded_subcategory)
        QUALIFY delivery = min(delivery) OVER (PARTITION BY id)
    )
)
SELECT f.id, f.product_id, f.amount, if(p.id IS NULL, 'held', 'released') AS status,
    p.product_key, p.extracted_at AS released_at
FROM known_sales f LEFT JOIN products p ON p.id = f.product_id
WHERE p.delivery IS DISTINCT FROM 0
