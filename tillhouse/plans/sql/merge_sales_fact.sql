WITH last_accepted AS (
    SELECT f.*, s.store_key, p.product_key, c.customer_key, count(*) OVER sale > 1 AS matched,
        min(delivery) OVER sale AS first_delivery,
        arg_min(extracted_at, delivery) OVER sale AS first_at
    FROM sales_versions f
    JOIN loaded_store s ON s.id = f.store_id
    JOIN loaded_product p ON p.id = f.product_id
    LEFT JOIN loaded_customer c ON c.id = f.customer_id
    WINDOW sale AS (PARTITION BY f.id)
    QUALIFY delivery = max(delivery) OVER sale
)
SELECT row_number() OVER (ORDER BY first_delivery, id) AS sales_key,
    id, store_id, store_key, product_id, product_key, customer_id, customer_key,
    transaction_time, quantity, amount, discount,
    matched AS active_flag, first_at AS created_at, first_at AS updated_at
FROM last_accepted
