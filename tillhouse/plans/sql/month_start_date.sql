SELECT id, transaction_time, date_trunc('month', transaction_time)::DATE AS month FROM retail_sales
