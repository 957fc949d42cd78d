WITH totals AS (
    SELECT region_id, strftime(transaction_time, '%Y-%m') AS year_month, product_id,
        sum(coalesce(quantity, 0))::BIGINT AS total_quantity,
        sum(coalesce(amount, 0))::DECIMAL(20, 2) AS total_amount
    FROM retail_sales f JOIN known_store s ON s.id = f.store_id
    WHERE region_id IS NOT NULL AND product_id IS NOT NULL AND transaction_time IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT region_id, year_month, (row_number() OVER best_first)::INTEGER AS sales_rank,
    product_id, total_quantity, total_amount
FROM totals
WINDOW best_first AS (PARTITION BY region_id, year_month ORDER BY total_amount DESC, product_id)
QUALIFY sales_rank <= 5
