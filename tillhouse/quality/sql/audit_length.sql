WITH everything AS (
    SELECT 'retail_country' AS table_name, * FROM retail_country
    UNION ALL BY NAME SELECT 'retail_region' AS table_name, * FROM retail_region
    UNION ALL BY NAME SELECT 'retail_store' AS table_name, * FROM retail_store
    UNION ALL BY NAME SELECT 'retail_category' AS table_name, * FROM retail_category
    UNION ALL BY NAME SELECT 'retail_subcategory' AS table_name, * FROM retail_subcategory
    UNION ALL BY NAME SELECT 'retail_product' AS table_name, * FROM retail_product
    UNION ALL BY NAME SELECT 'retail_customer' AS table_name, * FROM retail_customer
    UNION ALL BY NAME SELECT 'product_delta' AS table_name, * FROM product_delta
    UNION ALL BY NAME SELECT 'customer_delta' AS table_name, * FROM customer_delta
)
SELECT table_name, id, column_name, length(content)::INTEGER AS char_count,
    if(column_name = 'category_desc', 1024, 256) AS max_chars
FROM everything UNPIVOT (content FOR column_name IN (
    country_desc, region_desc, store_desc, category_desc, subcategory_desc, product_desc,
    customer_first_name, customer_middle_name, customer_last_name, customer_address
))
WHERE char_count > max_chars
