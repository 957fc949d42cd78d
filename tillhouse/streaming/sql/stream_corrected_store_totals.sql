WITH counting AS (
    FROM (FROM retail_sales UNION ALL BY NAME FROM sales_delta)
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY extracted_at DESC NULLS LAST, amount DESC NULLS LAST, quantity DESC NULLS LAST,
            store_id DESC NULLS LAST, transaction_time DESC NULLS LAST
    )
)
SELECT store_id, strftime(transaction_time, '%Y-%m') AS year_month, count(*) AS sale_count,
    sum(coalesce(quantity, 0))::BIGINT AS total_quantity,
    sum(coalesce(amount, 0))::DECIMAL(20, 2) AS total_amount
FROM counting GROUP BY 1, 2
