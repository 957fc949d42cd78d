WITH
-- known_*: the rows that pass the id rule, in a table or within each of its deliveries.
known_country AS (
    SELECT * FROM (SELECT DISTINCT * FROM retail_country WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
known_region AS (
    SELECT * FROM (SELECT DISTINCT * FROM retail_region WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
known_store AS (
    SELECT * FROM (SELECT DISTINCT * FROM retail_store WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
known_category AS (
    SELECT * FROM (SELECT DISTINCT * FROM retail_category WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
known_subcategory AS (
    SELECT * FROM (SELECT DISTINCT * FROM retail_subcategory WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
known_product AS (
    SELECT * FROM (SELECT DISTINCT * FROM retail_product WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
known_customer AS (
    SELECT * FROM (SELECT DISTINCT * FROM retail_customer WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
known_sales AS (
    SELECT * FROM (SELECT DISTINCT * FROM retail_sales WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
known_product_delta AS (
    SELECT * FROM (SELECT DISTINCT * FROM product_delta WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id, extracted_at) = 1
),
known_customer_delta AS (
    SELECT * FROM (SELECT DISTINCT * FROM customer_delta WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id, extracted_at) = 1
),
known_sales_delta AS (
    SELECT * FROM (SELECT DISTINCT * FROM sales_delta WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id, extracted_at) = 1
),

-- *_versions: the known rows of the full extract, as delivery 0, and of each later delivery.
product_versions AS (
    SELECT *, TIMESTAMP '2024-01-01' AS extracted_at, 0 AS delivery FROM known_product
    UNION ALL
    SELECT *, dense_rank() OVER (ORDER BY extracted_at) FROM known_product_delta
),
customer_versions AS (
    SELECT *, TIMESTAMP '2024-01-01' AS extracted_at, 0 AS delivery FROM known_customer
    UNION ALL
    SELECT *, dense_rank() OVER (ORDER BY extracted_at) FROM known_customer_delta
),
sales_versions AS (
    SELECT *, TIMESTAMP '2024-01-01' AS extracted_at, 0 AS delivery FROM known_sales
    UNION ALL
    SELECT *, dense_rank() OVER (ORDER BY extracted_at) FROM known_sales_delta
),

-- loaded_*: the known rows that have their required parents, with their own and the parents' keys.
loaded_country AS (SELECT row_number() OVER (ORDER BY id) AS country_key, * FROM known_country),
loaded_region AS (
    SELECT row_number() OVER (ORDER BY r.id) AS region_key, r.*, c.country_key
    FROM known_region r JOIN loaded_country c ON c.id = r.country_id
),
loaded_store AS (
    SELECT row_number() OVER (ORDER BY s.id) AS store_key, s.*, r.region_key
    FROM known_store s JOIN loaded_region r ON r.id = s.region_id
),
loaded_category AS (SELECT row_number() OVER (ORDER BY id) AS category_key, * FROM known_category),
loaded_subcategory AS (
    SELECT row_number() OVER (ORDER BY s.id) AS subcategory_key, s.*, c.category_key
    FROM known_subcategory s JOIN loaded_category c ON c.id = s.category_id
),
loaded_product AS (
    SELECT row_number() OVER (ORDER BY p.id) AS product_key, p.*, s.subcategory_key
    FROM known_product p JOIN loaded_subcategory s ON s.id = p.subcategory_id
),
loaded_customer AS (SELECT row_number() OVER (ORDER BY id) AS customer_key, * FROM known_customer),
loaded_sales AS (
    SELECT row_number() OVER (ORDER BY f.id) AS sales_key, f.*, s.store_key, p.product_key
    FROM known_sales f
    JOIN loaded_store s ON s.id = f.store_id
    JOIN loaded_product p ON p.id = f.product_id
),
store_chains AS (
    SELECT s.id AS store_id, s.store_key, s.region_id, s.region_key, r.country_id, r.country_key
    FROM loaded_store s JOIN loaded_region r ON r.id = s.region_id
),

-- built_*: the same for a load through CSV extracts, which first turns empty text into null.
built_country AS (
    SELECT row_number() OVER (ORDER BY id) AS country_key, *
    FROM (
        SELECT id, nullif(country_desc, '') AS country_desc FROM retail_country WHERE id IS NOT NULL
        GROUP BY 1, 2 QUALIFY count(*) OVER (PARTITION BY id) = 1
    )
),
built_region AS (
    SELECT row_number() OVER (ORDER BY r.id) AS region_key,
        r.id, country_id, country_key, region_desc
    FROM (
        SELECT id, country_id, nullif(region_desc, '') AS region_desc
        FROM retail_region WHERE id IS NOT NULL
        GROUP BY 1, 2, 3 QUALIFY count(*) OVER (PARTITION BY id) = 1
    ) r JOIN built_country c ON c.id = r.country_id
),
built_store AS (
    SELECT row_number() OVER (ORDER BY s.id) AS store_key, s.id, region_id, region_key, store_desc
    FROM (
        SELECT id, region_id, nullif(store_desc, '') AS store_desc
        FROM retail_store WHERE id IS NOT NULL
        GROUP BY 1, 2, 3 QUALIFY count(*) OVER (PARTITION BY id) = 1
    ) s JOIN built_region r ON r.id = s.region_id
),
built_category AS (
    SELECT row_number() OVER (ORDER BY id) AS category_key, *
    FROM (
        SELECT id, nullif(category_desc, '') AS category_desc
        FROM retail_category WHERE id IS NOT NULL
        GROUP BY 1, 2 QUALIFY count(*) OVER (PARTITION BY id) = 1
    )
),
built_subcategory AS (
    SELECT row_number() OVER (ORDER BY s.id) AS subcategory_key,
        s.id, category_id, category_key, subcategory_desc
    FROM (
        SELECT id, category_id, nullif(subcategory_desc, '') AS subcategory_desc
        FROM retail_subcategory WHERE id IS NOT NULL
        GROUP BY 1, 2, 3 QUALIFY count(*) OVER (PARTITION BY id) = 1
    ) s JOIN built_category c ON c.id = s.category_id
),
built_product AS (
    SELECT row_number() OVER (ORDER BY p.id) AS product_key,
        p.id, subcategory_id, subcategory_key, product_desc
    FROM (
        SELECT id, subcategory_id, nullif(product_desc, '') AS product_desc
        FROM retail_product WHERE id IS NOT NULL
        GROUP BY 1, 2, 3 QUALIFY count(*) OVER (PARTITION BY id) = 1
    ) p JOIN built_subcategory s ON s.id = p.subcategory_id
),
built_customer AS (
    SELECT row_number() OVER (ORDER BY id) AS customer_key, *
    FROM (
        SELECT id,
            nullif(customer_first_name, '') AS customer_first_name,
            nullif(customer_middle_name, '') AS customer_middle_name,
            nullif(customer_last_name, '') AS customer_last_name,
            nullif(customer_address, '') AS customer_address
        FROM retail_customer WHERE id IS NOT NULL
        GROUP BY 1, 2, 3, 4, 5 QUALIFY count(*) OVER (PARTITION BY id) = 1
    )
),
built_sales AS (
    SELECT row_number() OVER (ORDER BY f.id) AS sales_key,
        f.id, store_id, store_key, product_id, product_key, customer_id, customer_key,
        transaction_time, quantity, amount, discount
    FROM known_sales f
    JOIN built_store s ON s.id = f.store_id
    JOIN built_product p ON p.id = f.product_id
    LEFT JOIN built_customer c ON c.id = f.customer_id
),
built_bridge AS (
    SELECT row_number() OVER (ORDER BY f.id) AS location_key,
        row_number() OVER (ORDER BY f.id) AS id,
        f.id AS sales_id, b.sales_key, f.store_id, s.store_key,
        s.region_id, s.region_key, r.country_id, r.country_key
    FROM known_sales f
    JOIN built_store s ON s.id = f.store_id
    JOIN built_region r ON r.id = s.region_id
    LEFT JOIN built_sales b ON b.id = f.id
),

-- The levels of both hierarchies in one shape, from both complete extracts, and what of them is known.
hierarchy_rows AS (
    SELECT *, TIMESTAMP '2024-01-01' AS load_time FROM (
        SELECT 'country' AS level, id, NULL::BIGINT AS parent_id, country_desc AS description
        FROM retail_country
        UNION ALL SELECT 'region', * FROM retail_region
        UNION ALL SELECT 'store', * FROM retail_store
        UNION ALL SELECT 'category', id, NULL, category_desc FROM retail_category
        UNION ALL SELECT 'subcategory', * FROM retail_subcategory
        UNION ALL SELECT 'product', * FROM retail_product
    )
    UNION ALL
    SELECT level,
        CASE level
            WHEN 'country' THEN country_id WHEN 'region' THEN region_id WHEN 'store' THEN store_id
            WHEN 'category' THEN category_id WHEN 'subcategory' THEN subcategory_id
        END,
        CASE level
            WHEN 'region' THEN country_id WHEN 'store' THEN region_id
            WHEN 'subcategory' THEN category_id
        END,
        member_desc, TIMESTAMP '2024-02-13'
    FROM second_hierarchy
    UNION ALL SELECT 'product', *, TIMESTAMP '2024-02-13' FROM second_product
),
hierarchy_known AS (
    SELECT *,
        CASE level
            WHEN 'region' THEN 'country' WHEN 'store' THEN 'region'
            WHEN 'subcategory' THEN 'category' WHEN 'product' THEN 'subcategory'
        END AS parent_level
    FROM (
        SELECT DISTINCT level, id, parent_id, nullif(description, '') AS description, load_time
        FROM hierarchy_rows WHERE id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY level, id, load_time) = 1
),
hierarchy_tops AS (SELECT * FROM hierarchy_known WHERE parent_level IS NULL),
hierarchy_middles AS (
    SELECT * FROM hierarchy_known c SEMI JOIN hierarchy_tops p
        ON p.level = c.parent_level AND p.id = c.parent_id AND p.load_time <= c.load_time
),
hierarchy_accepted AS (
    SELECT * FROM hierarchy_tops
    UNION ALL SELECT * FROM hierarchy_middles
    UNION ALL
    SELECT * FROM hierarchy_known c SEMI JOIN hierarchy_middles p
        ON p.level = c.parent_level AND p.id = c.parent_id AND p.load_time <= c.load_time
),
-- Each member's last accepted row after both extracts, with the key that its first one got.
hierarchy_merged AS (
    SELECT *, row_number() OVER (PARTITION BY level ORDER BY created_at, id) AS own_key
    FROM (
        SELECT *, min(load_time) OVER (PARTITION BY level, id) AS created_at
        FROM hierarchy_accepted
        QUALIFY load_time = max(load_time) OVER (PARTITION BY level, id)
    )
),
known_second_sales AS (
    SELECT * FROM (SELECT DISTINCT * FROM second_sales WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),

-- The data lines of the delivered sales files: split, typed, and judged.
sales_fields AS (
    SELECT file_name, line_no, line_text,
        [nullif(trim(field, ' '), '') FOR field IN string_split(line_text, ',')] AS f
    FROM landed_lines WHERE entity = 'sales' AND line_no > 1
),
typed_sales_fields AS (
    SELECT *,
        if(f[1] SIMILAR TO '-?[0-9]{1,18}', try_cast(f[1] AS BIGINT), NULL) AS id,
        if(f[2] SIMILAR TO '-?[0-9]{1,18}', try_cast(f[2] AS BIGINT), NULL) AS store_id,
        if(f[3] SIMILAR TO '-?[0-9]{1,18}', try_cast(f[3] AS BIGINT), NULL) AS product_id,
        if(f[4] SIMILAR TO '-?[0-9]{1,18}', try_cast(f[4] AS BIGINT), NULL) AS customer_id,
        if(
            f[5] SIMILAR TO '[0-9]{4}(-[0-9]{1,2}){2} [0-9]{1,2}(:[0-9]{1,2}){2}'
                AND f[5] NOT LIKE '0000%',
            try_strptime(f[5], '%Y-%m-%d %H:%M:%S'),
            NULL
        ) AS transaction_time,
        if(f[6] SIMILAR TO '-?[0-9]{1,18}', try_cast(f[6] AS BIGINT), NULL) AS quantity,
        if(f[7] SIMILAR TO '-?[0-9]{1,17}(\.[0-9]+)?', try_cast(f[7] AS DECIMAL(20, 2)), NULL)
            AS amount,
        if(f[8] SIMILAR TO '-?[0-9]{1,17}(\.[0-9]+)?', try_cast(f[8] AS DECIMAL(20, 2)), NULL)
            AS discount
    FROM sales_fields
),
sales_lines AS (
    SELECT *,
        CASE
            WHEN len(f) <> 8 THEN 0
            WHEN id IS NULL AND f[1] IS NOT NULL THEN 1
            WHEN store_id IS NULL THEN 2
            WHEN product_id IS NULL THEN 3
            WHEN customer_id IS NULL AND f[4] IS NOT NULL THEN 4
            WHEN transaction_time IS NULL AND f[5] IS NOT NULL THEN 5
            WHEN quantity IS NULL AND f[6] IS NOT NULL THEN 6
            WHEN amount IS NULL AND f[7] IS NOT NULL THEN 7
            WHEN discount IS NULL AND f[8] IS NOT NULL THEN 8
        END AS faulty_field
    FROM typed_sales_fields
),

-- The distinct products of each numbered basket.
basket_items AS (
    SELECT DISTINCT
        dense_rank() OVER (ORDER BY store_id, customer_id, transaction_time) AS basket, product_id
    FROM retail_sales
    WHERE store_id IS NOT NULL AND customer_id IS NOT NULL
        AND transaction_time IS NOT NULL AND product_id IS NOT NULL
)
