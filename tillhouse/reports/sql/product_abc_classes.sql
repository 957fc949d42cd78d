WITH ranked AS (
    SELECT product_id, sum(amount) AS total, row_number() OVER best_first AS sales_rank,
        sum(sum(amount)) OVER best_first AS cumulative, sum(sum(amount)) OVER () AS revenue
    FROM retail_sales WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING sum(amount) > 0
    WINDOW best_first AS (ORDER BY sum(amount) DESC, product_id)
)
SELECT product_id, total::DECIMAL(20, 2) AS total_amount, sales_rank,
    cumulative::DOUBLE / revenue::DOUBLE AS cumulative_share,
    CASE
        WHEN (cumulative - total) * 5 < revenue * 4 THEN 'A'
        WHEN (cumulative - total) * 20 < revenue * 19 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
