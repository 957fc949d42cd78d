WITH copied (table_name, snapshot_rows, snapshot_distinct_rows, amount) AS (
    SELECT 'country', count(*), count(DISTINCT t), NULL FROM retail_country t
    UNION ALL SELECT 'region', count(*), count(DISTINCT t), NULL FROM retail_region t
    UNION ALL SELECT 'store', count(*), count(DISTINCT t), NULL FROM retail_store t
    UNION ALL SELECT 'category', count(*), count(DISTINCT t), NULL FROM retail_category t
    UNION ALL SELECT 'subcategory', count(*), count(DISTINCT t), NULL FROM retail_subcategory t
    UNION ALL SELECT 'product', count(*), count(DISTINCT t), NULL FROM retail_product t
    UNION ALL SELECT 'customer', count(*), count(DISTINCT t), NULL FROM retail_customer t
    UNION ALL SELECT 'sales', count(*), count(DISTINCT t), sum(amount) FROM retail_sales t
)
SELECT table_name,
    CASE table_name
        WHEN 'customer' THEN 0
        WHEN 'sales' THEN snapshot_rows + (SELECT count(*) FROM sales_delta)
        ELSE snapshot_rows
    END AS live_rows,
    snapshot_rows, snapshot_distinct_rows, amount::DECIMAL(20, 2) AS snapshot_amount
FROM copied
