SELECT date_trunc('month', transaction_time)::DATE AS month,
    sum(amount)::DECIMAL(20, 2) AS total_sales_amount, true AS active_flag,
    TIMESTAMP '2024-01-01' AS created_at, TIMESTAMP '2024-01-01' AS updated_at
FROM retail_sales GROUP BY 1
