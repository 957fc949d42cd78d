SELECT store_id, isodow(transaction_time)::INTEGER AS day_of_week,
    hour(transaction_time)::INTEGER AS hour_of_day, count(*) AS sale_count,
    count(*) - count(customer_id) AS anonymous_sales,
    count(DISTINCT transaction_time::DATE) AS trading_days,
    sum(coalesce(amount, 0))::DECIMAL(20, 2) AS total_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS store_share
FROM retail_sales WHERE store_id IS NOT NULL AND transaction_time IS NOT NULL GROUP BY 1, 2, 3
