SELECT id, transaction_time, TIMESTAMP '2024-01-01' AS loaded_at FROM retail_sales
