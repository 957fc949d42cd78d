SELECT id, store_id, product_id, customer_id, transaction_time, quantity, amount, discount
FROM sales_lines
QUALIFY count(faulty_field) OVER (PARTITION BY file_name) = 0
