WITH last_accepted AS (
    SELECT p.*, s.subcategory_key, count(*) OVER product > 1 AS matched,
        min(delivery) OVER product AS first_delivery,
        arg_min(extracted_at, delivery) OVER product AS first_at
    FROM product_versions p JOIN loaded_subcategory s ON s.id = p.subcategory_id
    WINDOW product AS (PARTITION BY p.id)
    QUALIFY delivery = max(delivery) OVER product
)
SELECT row_number() OVER (ORDER BY first_delivery, id) AS product_key,
    id, subcategory_id, subcategory_key, product_desc,
    matched AS active_flag, first_at AS created_at, first_at AS updated_at
FROM last_accepted
