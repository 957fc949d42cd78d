WITH sales AS (
    SELECT 'retail_sales' AS table_name, * FROM retail_sales
    UNION ALL BY NAME
    SELECT 'sales_delta' AS table_name, * FROM sales_delta
)
SELECT table_name, 'store_id' AS column_name, id, transaction_time, amount
FROM sales WHERE store_id IS NULL
UNION ALL
SELECT table_name, 'product_id', id, transaction_time, amount FROM sales WHERE product_id IS NULL
