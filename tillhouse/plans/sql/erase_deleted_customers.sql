WITH erased AS (SELECT id FROM retail_customer EXCEPT SELECT id FROM second_customer),
stored AS (
    SELECT unnest(['landing', 'staging']) AS layer, 'customer' AS table_name,
        id AS customer_id, NULL::BIGINT AS customer_key, NULL::DECIMAL(20, 2) AS amount
    FROM retail_customer
    UNION ALL
    SELECT unnest(['landing', 'staging']), 'sales', customer_id, NULL, amount FROM retail_sales
    UNION ALL SELECT 'target', 'customer', id, customer_key, NULL FROM built_customer
    UNION ALL SELECT 'target', 'sales', customer_id, customer_key, amount FROM built_sales
)
SELECT layer, table_name, count(*) AS row_count,
    count(customer_id) FILTER (e.id IS NULL) AS identified_rows,
    (sum(customer_key) FILTER (e.id IS NULL))::BIGINT AS customer_key_sum,
    sum(amount)::DECIMAL(20, 2) AS total_amount
FROM stored LEFT JOIN erased e ON e.id = customer_id
WHERE table_name = 'sales' OR e.id IS NULL
GROUP BY layer, table_name
