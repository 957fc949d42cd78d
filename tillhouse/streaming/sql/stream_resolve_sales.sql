SELECT DISTINCT f.id, store_id, store_key, product_id, product_key, customer_id, customer_key,
    transaction_time, quantity, amount, discount
FROM retail_sales f
JOIN loaded_store s ON s.id = f.store_id
JOIN loaded_product p ON p.id = f.product_id
LEFT JOIN loaded_customer c ON c.id = f.customer_id
WHERE f.id IS NOT NULL
