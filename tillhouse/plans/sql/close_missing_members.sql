WITH members AS (
    SELECT m.level, m.id, k.own_key, m.parent_level, m.parent_id,
        EXISTS (
            SELECT 1 FROM hierarchy_rows r
            WHERE r.level = m.level AND r.id = m.id AND r.load_time > m.load_time
        ) AS is_open
    FROM hierarchy_accepted m JOIN hierarchy_merged k ON k.level = m.level AND k.id = m.id
    WHERE m.load_time = TIMESTAMP '2024-01-01'
    UNION ALL
    SELECT 'customer', id, customer_key, NULL, NULL,
        EXISTS (SELECT 1 FROM second_customer s WHERE s.id = c.id)
    FROM built_customer c
),
reached AS (
    SELECT amount,
        unnest(['store', 'region', 'country', 'product', 'subcategory', 'category', 'customer'])
            AS level,
        unnest([store_id, region_id, country_id, product_id, subcategory_id, category_id,
                customer_id]) AS id
    FROM built_sales f
    JOIN built_store s ON s.id = f.store_id
    JOIN built_region r ON r.id = s.region_id
    JOIN built_product p ON p.id = f.product_id
    JOIN built_subcategory c ON c.id = p.subcategory_id
)
SELECT m.level AS table_name, m.id, own_key, TIMESTAMP '2024-02-13' AS closed_at,
    (
        SELECT count(*) FROM members c
        WHERE c.parent_level = m.level AND c.parent_id = m.id AND c.is_open
    ) AS open_children,
    coalesce(t.sale_count, 0) AS sale_count, t.total_amount
FROM members m
LEFT JOIN (
    SELECT level, id, count(*) AS sale_count, sum(amount)::DECIMAL(20, 2) AS total_amount
    FROM reached GROUP BY level, id
) t ON t.level = m.level AND t.id = m.id
WHERE NOT m.is_open
