WITH totals AS (
    SELECT store_id, date_trunc('month', transaction_time)::DATE AS month,
        sum(coalesce(amount, 0))::DECIMAL(20, 2) AS total
    FROM retail_sales WHERE store_id IS NOT NULL AND transaction_time IS NOT NULL GROUP BY 1, 2
)
SELECT t.store_id, t.month, t.total AS total_amount,
    (sum(t.total) OVER (PARTITION BY t.store_id, year(t.month) ORDER BY t.month))::DECIMAL(20, 2)
        AS year_to_date_amount,
    if(m.total > 0, (t.total - m.total)::DOUBLE / m.total::DOUBLE, NULL) AS month_growth,
    if(y.total > 0, (t.total - y.total)::DOUBLE / y.total::DOUBLE, NULL) AS year_growth
FROM totals t
LEFT JOIN totals m ON m.store_id = t.store_id AND m.month = t.month - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.store_id = t.store_id AND y.month = t.month - INTERVAL 12 MONTH
