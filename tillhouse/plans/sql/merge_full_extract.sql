WITH customer_rows AS (
    SELECT * FROM (
        SELECT DISTINCT id, load_time, nullif(customer_address, '') AS description,
            nullif(customer_first_name, ''), nullif(customer_middle_name, ''),
            nullif(customer_last_name, '')
        FROM (
            SELECT *, TIMESTAMP '2024-01-01' AS load_time FROM retail_customer
            UNION ALL SELECT *, TIMESTAMP '2024-02-13' FROM second_customer
        )
        WHERE id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY id, load_time) = 1
),
customers AS (
    SELECT *, row_number() OVER (ORDER BY since, id) AS own_key
    FROM (
        SELECT id, load_time, description, min(load_time) OVER (PARTITION BY id) AS since
        FROM customer_rows QUALIFY load_time = max(load_time) OVER (PARTITION BY id)
    )
),
sales AS (
    SELECT f.*, s.own_key AS store_key, p.own_key AS product_key, c.own_key AS customer_key,
        min(f.load_time) OVER (PARTITION BY f.id) AS created_at
    FROM (
        SELECT *, TIMESTAMP '2024-01-01' AS load_time FROM known_sales
        UNION ALL SELECT *, TIMESTAMP '2024-02-13' FROM known_second_sales
    ) f
    JOIN hierarchy_merged s
        ON s.level = 'store' AND s.id = f.store_id AND s.created_at <= f.load_time
    JOIN hierarchy_merged p
        ON p.level = 'product' AND p.id = f.product_id AND p.created_at <= f.load_time
    LEFT JOIN customers c ON c.id = f.customer_id AND c.since <= f.load_time
    QUALIFY f.load_time = max(f.load_time) OVER (PARTITION BY f.id)
)
SELECT 'sales' AS table_name, id, row_number() OVER (ORDER BY created_at, id) AS own_key,
    store_key AS parent_key, NULL::VARCHAR AS description, product_key, customer_key,
    transaction_time, quantity, amount, discount,
    load_time > created_at AS active_flag, created_at, created_at AS updated_at
FROM sales
UNION ALL BY NAME
SELECT 'customer' AS table_name, id, own_key, description,
    true AS active_flag, load_time AS created_at, load_time AS updated_at
FROM customers
UNION ALL BY NAME
SELECT m.level AS table_name, m.id, m.own_key, p.own_key AS parent_key, m.description,
    m.load_time > m.created_at AS active_flag, m.created_at, m.created_at AS updated_at
FROM hierarchy_merged m
LEFT JOIN hierarchy_merged p ON p.level = m.parent_level AND p.id = m.parent_id
