WITH cells (table_name, id, nulls) AS (
    SELECT 'country', id, [id IS NULL, country_desc IS NULL] FROM retail_country
    UNION ALL
    SELECT 'region', id, [id IS NULL, country_id IS NULL, region_desc IS NULL] FROM retail_region
    UNION ALL
    SELECT 'store', id, [id IS NULL, region_id IS NULL, store_desc IS NULL] FROM retail_store
    UNION ALL
    SELECT 'category', id, [id IS NULL, category_desc IS NULL] FROM retail_category
    UNION ALL
    SELECT 'subcategory', id, [id IS NULL, category_id IS NULL, subcategory_desc IS NULL]
    FROM retail_subcategory
    UNION ALL
    SELECT 'product', id, [id IS NULL, subcategory_id IS NULL, product_desc IS NULL]
    FROM retail_product
    UNION ALL
    SELECT 'customer', id, [
        id IS NULL, customer_first_name IS NULL, customer_middle_name IS NULL,
        customer_last_name IS NULL, customer_address IS NULL
    ] FROM retail_customer
    UNION ALL
    SELECT 'sales', id, [
        id IS NULL, store_id IS NULL, product_id IS NULL, customer_id IS NULL,
        transaction_time IS NULL, quantity IS NULL, amount IS NULL, discount IS NULL
    ] FROM retail_sales
    UNION ALL
    SELECT 'location_hierarchy', id, [false] FROM known_sales JOIN store_chains USING (store_id)
)
SELECT table_name, count(nulls) AS row_count, count(DISTINCT id) AS distinct_ids,
    coalesce(sum(list_sum(nulls::INTEGER[])), 0)::BIGINT AS null_cells
FROM unnest([
    'country', 'region', 'store', 'category', 'subcategory', 'product', 'customer', 'sales',
    'location_hierarchy'
]) AS names (table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
