WITH customers AS (
    SELECT customer_id, (DATE '2024-01-01' - max(transaction_time::DATE))::INTEGER AS recency_days,
        count(DISTINCT transaction_time::DATE) AS frequency,
        sum(coalesce(amount, 0))::DECIMAL(20, 2) AS monetary
    FROM retail_sales WHERE customer_id IS NOT NULL AND transaction_time < TIMESTAMP '2024-01-01'
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM customers
