SELECT id, transaction_time, date_trunc('month', transaction_time)::TIMESTAMP AS month_start
FROM retail_sales
