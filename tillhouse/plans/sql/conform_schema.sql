SELECT id, store_id, product_id, customer_id, transaction_time, quantity, amount, discount
FROM sales_lines WHERE faulty_field IS NULL
