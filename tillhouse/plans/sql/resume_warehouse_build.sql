WITH counts (table_name, row_count, hours_later) AS (
    SELECT 'country', count(*), 0 FROM built_country
    UNION ALL SELECT 'region', count(*), 0 FROM built_region
    UNION ALL SELECT 'store', count(*), 0 FROM built_store
    UNION ALL SELECT 'category', count(*), 0 FROM built_category
    UNION ALL SELECT 'subcategory', count(*), 0 FROM built_subcategory
    UNION ALL SELECT 'product', count(*), 0 FROM built_product
    UNION ALL SELECT 'customer', count(*), 0 FROM built_customer
    UNION ALL SELECT 'sales', count(*), 1 FROM built_sales
    UNION ALL SELECT 'location_hierarchy', count(*), 1 FROM built_bridge
)
SELECT table_name, row_count, row_count * (row_count + 1) // 2 AS key_sum,
    if(row_count > 0, TIMESTAMP '2024-01-01' + to_hours(hours_later), NULL) AS loaded_at
FROM counts
