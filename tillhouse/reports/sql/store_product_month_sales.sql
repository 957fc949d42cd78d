SELECT store_key, product_key, strftime(transaction_time, '%Y-%m') AS year_month,
    sum(quantity)::BIGINT AS total_quantity, sum(amount)::DECIMAL(20, 2) AS total_amount,
    true AS active_flag, TIMESTAMP '2024-01-01' AS created_at, TIMESTAMP '2024-01-01' AS updated_at
FROM loaded_sales GROUP BY 1, 2, 3
