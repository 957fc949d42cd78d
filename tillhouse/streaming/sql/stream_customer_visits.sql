WITH marked AS (
    SELECT *,
        transaction_time > INTERVAL 30 MINUTE
            + lag(transaction_time)
                OVER (PARTITION BY customer_id, store_id ORDER BY transaction_time)
            AS starts_visit
    FROM retail_sales
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND transaction_time IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (starts_visit)
            OVER (PARTITION BY customer_id, store_id ORDER BY transaction_time) AS visit
    FROM marked
)
SELECT customer_id, store_id, min(transaction_time) AS visit_start,
    max(transaction_time) AS visit_end, count(*) AS sale_count,
    sum(coalesce(amount, 0))::DECIMAL(20, 2) AS total_amount
FROM numbered GROUP BY customer_id, store_id, visit
