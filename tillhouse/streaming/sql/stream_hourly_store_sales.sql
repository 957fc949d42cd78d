SELECT store_id, date_trunc('hour', transaction_time) AS hour_start, count(*) AS sale_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(coalesce(amount, 0))::DECIMAL(20, 2) AS total_amount
FROM (SELECT DISTINCT * FROM retail_sales)
WHERE store_id IS NOT NULL AND transaction_time IS NOT NULL GROUP BY 1, 2
