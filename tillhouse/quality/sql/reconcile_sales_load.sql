WITH judged AS (
    SELECT *,
        CASE
            WHEN id IS NULL THEN 'null_id'
            WHEN id NOT IN (SELECT id FROM known_sales) THEN 'conflicting_id'
            WHEN row_number() OVER (PARTITION BY id) > 1 THEN 'repeat'
            WHEN store_id IS NULL OR store_id NOT IN (SELECT id FROM loaded_store) THEN 'no_store'
            WHEN product_id IS NULL OR product_id NOT IN (SELECT id FROM loaded_product)
                THEN 'no_product'
            ELSE 'loaded'
        END AS outcome
    FROM retail_sales
)
SELECT strftime(transaction_time, '%Y-%m') AS year_month, outcome, count(*) AS row_count,
    sum(quantity)::BIGINT AS total_quantity, sum(amount)::DECIMAL(20, 2) AS total_amount
FROM judged GROUP BY 1, 2
