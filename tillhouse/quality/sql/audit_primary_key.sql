WITH everything AS (
    SELECT 'retail_country' AS table_name, * FROM retail_country
    UNION ALL BY NAME SELECT 'retail_region' AS table_name, * FROM retail_region
    UNION ALL BY NAME SELECT 'retail_store' AS table_name, * FROM retail_store
    UNION ALL BY NAME SELECT 'retail_category' AS table_name, * FROM retail_category
    UNION ALL BY NAME SELECT 'retail_subcategory' AS table_name, * FROM retail_subcategory
    UNION ALL BY NAME SELECT 'retail_product' AS table_name, * FROM retail_product
    UNION ALL BY NAME SELECT 'retail_customer' AS table_name, * FROM retail_customer
    UNION ALL BY NAME SELECT 'retail_sales' AS table_name, * FROM retail_sales
    UNION ALL BY NAME SELECT 'product_delta' AS table_name, * FROM product_delta
    UNION ALL BY NAME SELECT 'customer_delta' AS table_name, * FROM customer_delta
    UNION ALL BY NAME SELECT 'sales_delta' AS table_name, * FROM sales_delta
)
SELECT table_name, id, extracted_at, count(*) AS row_count, count(DISTINCT e) AS distinct_rows
FROM everything e
GROUP BY 1, 2, 3
HAVING count(*) > 1 OR id IS NULL
