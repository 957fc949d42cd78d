-- The later extract's rows are those without a delivery time.
WITH images AS (
    SELECT DISTINCT * FROM (
        SELECT 'product' AS table_name, id, extracted_at,
            ['subcategory_id', 'product_desc'] AS names,
            [subcategory_id::VARCHAR, product_desc] AS image
        FROM (
            FROM product_delta
            UNION ALL SELECT *, TIMESTAMP '2024-01-01' FROM retail_product
            UNION ALL SELECT *, NULL FROM second_product
        )
        UNION ALL
        SELECT 'customer', id, extracted_at,
            ['customer_first_name', 'customer_middle_name', 'customer_last_name',
             'customer_address'],
            [customer_first_name, customer_middle_name, customer_last_name, customer_address]
        FROM (
            FROM customer_delta
            UNION ALL SELECT *, TIMESTAMP '2024-01-01' FROM retail_customer
            UNION ALL SELECT *, NULL FROM second_customer
        )
        UNION ALL
        SELECT 'sales', id, extracted_at,
            ['store_id', 'product_id', 'customer_id', 'transaction_time', 'quantity', 'amount',
             'discount'],
            [store_id::VARCHAR, product_id::VARCHAR, customer_id::VARCHAR,
             transaction_time::VARCHAR, quantity::VARCHAR, amount::VARCHAR, discount::VARCHAR]
        FROM (
            FROM sales_delta
            UNION ALL SELECT *, TIMESTAMP '2024-01-01' FROM retail_sales
            UNION ALL SELECT *, NULL FROM second_sales
        )
    )
    WHERE id IS NOT NULL
),
loads AS (
    SELECT table_name, id, extracted_at, names, any_value(image) AS image,
        count(*) > 1 AS conflicting
    FROM images GROUP BY table_name, id, extracted_at, names
),
expected AS (
    SELECT * FROM loads WHERE extracted_at IS NOT NULL AND NOT conflicting
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY table_name, id)
),
compared AS (
    SELECT table_name, id, e.extracted_at AS delivered_at,
        [e.names[i] FOR i IN range(1, 8) IF e.image[i] IS DISTINCT FROM f.image[i]] AS differing,
        CASE
            WHEN f.conflicting THEN 'conflicting'
            WHEN e.image IS NULL THEN 'undelivered'
            WHEN f.image IS NULL THEN 'removed'
            WHEN e.image IS DISTINCT FROM f.image THEN 'stale'
        END AS finding
    FROM expected e FULL JOIN (FROM loads WHERE extracted_at IS NULL) f USING (table_name, id)
)
SELECT table_name, id, finding,
    if(finding = 'stale', array_to_string(differing, ','), NULL) AS differing_columns, delivered_at
FROM compared WHERE finding IS NOT NULL
