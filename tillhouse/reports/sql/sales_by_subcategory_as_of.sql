WITH current_sales AS (FROM sales_versions QUALIFY delivery = max(delivery) OVER (PARTITION BY id)),
classed AS (
    SELECT f.*, p.subcategory_id
    FROM current_sales f
    LEFT JOIN (
        SELECT *, if(delivery = 0, TIMESTAMP '-infinity', extracted_at) AS since
        FROM product_versions
    ) p ON p.id = f.product_id AND p.since <= f.transaction_time
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY p.delivery DESC) = 1
)
SELECT strftime(transaction_time, '%Y-%m') AS year_month, subcategory_id, count(*) AS sale_count,
    sum(quantity)::BIGINT AS total_quantity, sum(amount)::DECIMAL(20, 2) AS total_amount
FROM classed GROUP BY 1, 2
