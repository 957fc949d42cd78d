WITH daily AS (
    SELECT store_id, transaction_time::DATE AS traded_on, sum(coalesce(amount, 0)) AS taken,
        max(transaction_time::DATE) OVER (PARTITION BY store_id) AS last_date
    FROM retail_sales WHERE store_id IS NOT NULL AND transaction_time IS NOT NULL GROUP BY 1, 2
),
carried AS (SELECT *, unnest(range(28))::INTEGER AS days_later FROM daily)
SELECT store_id, traded_on + days_later AS sales_date,
    sum(if(days_later = 0, taken, 0))::DECIMAL(20, 2) AS day_amount,
    sum(if(days_later < 7, taken, 0))::DECIMAL(20, 2) AS amount_7d,
    sum(taken)::DECIMAL(20, 2) AS amount_28d, count(*)::INTEGER AS trading_days_28d
FROM carried WHERE traded_on + days_later <= last_date GROUP BY 1, 2
