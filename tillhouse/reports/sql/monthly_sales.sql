SELECT date_trunc('month', transaction_time)::DATE AS month,
    sum(amount)::DECIMAL(20, 2) AS total_sales_amount
FROM retail_sales GROUP BY 1
