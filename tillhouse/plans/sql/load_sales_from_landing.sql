WITH valid AS (
    SELECT DISTINCT
        id, store_id, product_id, customer_id, transaction_time, quantity, amount, discount
    FROM sales_lines WHERE faulty_field IS NULL AND id IS NOT NULL
)
SELECT f.id, store_id, store_key, product_id, product_key, customer_id, customer_key,
    transaction_time, quantity, amount, discount
FROM (SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY id) = 1) f
JOIN loaded_store s ON s.id = f.store_id
JOIN loaded_product p ON p.id = f.product_id
LEFT JOIN loaded_customer c ON c.id = f.customer_id
