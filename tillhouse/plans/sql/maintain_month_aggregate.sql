WITH versions AS (
    SELECT *, lead(delivery) OVER in_order AS replaced_in,
        lead(extracted_at) OVER in_order AS replaced_at
    FROM sales_versions
    WINDOW in_order AS (PARTITION BY id ORDER BY delivery)
)
SELECT store_id, product_id, strftime(transaction_time, '%Y-%m') AS year_month,
    count(*) FILTER (replaced_in IS NULL) AS sale_count,
    (sum(quantity) FILTER (replaced_in IS NULL))::BIGINT AS total_quantity,
    (sum(amount) FILTER (replaced_in IS NULL))::DECIMAL(20, 2) AS total_amount,
    arg_max(coalesce(replaced_at, extracted_at), coalesce(replaced_in, delivery)) AS updated_at
FROM versions
GROUP BY 1, 2, 3
HAVING sale_count > 0
