WITH gaps AS (
    SELECT product_id, last_sold,
        lead(last_sold) OVER (PARTITION BY product_id ORDER BY last_sold) AS next_sold
    FROM (
        SELECT DISTINCT product_id, transaction_time::DATE AS last_sold FROM retail_sales
        WHERE product_id IS NOT NULL AND transaction_time IS NOT NULL AND quantity > 0
    )
)
SELECT *, (next_sold - last_sold)::INTEGER AS gap_days,
    avg(next_sold - last_sold) OVER product AS mean_gap_days
FROM gaps WHERE next_sold IS NOT NULL
WINDOW product AS (PARTITION BY product_id)
QUALIFY gap_days >= 14 AND gap_days * count(*) OVER product >= 3 * sum(gap_days) OVER product
