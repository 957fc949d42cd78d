SELECT f.id, store_id, store_key, product_id, product_key, customer_id, customer_key,
    transaction_time, quantity, amount, discount, extracted_at AS appended_at
FROM (FROM retail_sales UNION ALL BY NAME FROM sales_delta) f
LEFT JOIN loaded_store s ON s.id = f.store_id
LEFT JOIN loaded_product p ON p.id = f.product_id
LEFT JOIN loaded_customer c ON c.id = f.customer_id
WHERE f.id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY f.id ORDER BY extracted_at NULLS FIRST) = 1
    AND extracted_at IS NOT NULL
