SELECT id, transaction_time, strftime(transaction_time, '%Y-%m') AS year_month FROM retail_sales
