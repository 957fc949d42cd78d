WITH dangling (table_name, column_name, missing_id) AS (
    SELECT 'retail_region', 'country_id', country_id
    FROM retail_region c ANTI JOIN retail_country p ON p.id = c.country_id
    UNION ALL
    SELECT 'retail_store', 'region_id', region_id
    FROM retail_store c ANTI JOIN retail_region p ON p.id = c.region_id
    UNION ALL
    SELECT 'retail_subcategory', 'category_id', category_id
    FROM retail_subcategory c ANTI JOIN retail_category p ON p.id = c.category_id
    UNION ALL
    SELECT 'retail_product', 'subcategory_id', subcategory_id
    FROM retail_product c ANTI JOIN retail_subcategory p ON p.id = c.subcategory_id
    UNION ALL
    SELECT 'retail_sales', 'store_id', store_id
    FROM retail_sales c ANTI JOIN retail_store p ON p.id = c.store_id
    UNION ALL
    SELECT 'retail_sales', 'product_id', product_id
    FROM retail_sales c ANTI JOIN retail_product p ON p.id = c.product_id
    UNION ALL
    SELECT 'retail_sales', 'customer_id', customer_id
    FROM retail_sales c ANTI JOIN retail_customer p ON p.id = c.customer_id
)
SELECT *, count(*) AS row_count FROM dangling WHERE missing_id IS NOT NULL GROUP BY 1, 2, 3
