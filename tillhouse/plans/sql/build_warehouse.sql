WITH by_month AS (
    SELECT sum(amount) AS amount FROM retail_sales GROUP BY strftime(transaction_time, '%Y-%m')
),
by_store_and_product AS (
    SELECT store_key, product_key, sum(amount) AS amount
    FROM built_sales GROUP BY store_key, product_key, strftime(transaction_time, '%Y-%m')
),
totals (table_name, row_count, key_sum, amount) AS (
    SELECT 'country', count(*), 0, NULL FROM built_country
    UNION ALL SELECT 'region', count(*), sum(country_key), NULL FROM built_region
    UNION ALL SELECT 'store', count(*), sum(region_key), NULL FROM built_store
    UNION ALL SELECT 'category', count(*), 0, NULL FROM built_category
    UNION ALL SELECT 'subcategory', count(*), sum(category_key), NULL FROM built_subcategory
    UNION ALL SELECT 'product', count(*), sum(subcategory_key), NULL FROM built_product
    UNION ALL SELECT 'customer', count(*), 0, NULL FROM built_customer
    UNION ALL
    SELECT 'sales', count(*), sum(store_key + product_key + coalesce(customer_key, 0)), sum(amount)
    FROM built_sales
    UNION ALL
    SELECT 'location_hierarchy', count(*),
        sum(coalesce(sales_key, 0) + store_key + region_key + country_key), NULL
    FROM built_bridge
    UNION ALL SELECT 'monthly_sales', count(*), 0, sum(amount) FROM by_month
    UNION ALL
    SELECT 'store_product_month_sales', count(*), sum(store_key + product_key), sum(amount)
    FROM by_store_and_product
)
SELECT table_name, row_count, coalesce(key_sum, 0)::BIGINT AS parent_key_sum,
    amount::DECIMAL(20, 2) AS total_amount
FROM totals
