WITH records (name, others_null, texts) AS (
    SELECT 'country', [id IS NULL], [country_desc] FROM retail_country
    UNION ALL SELECT 'region', [id IS NULL, country_id IS NULL], [region_desc] FROM retail_region
    UNION ALL SELECT 'store', [id IS NULL, region_id IS NULL], [store_desc] FROM retail_store
    UNION ALL SELECT 'category', [id IS NULL], [category_desc] FROM retail_category
    UNION ALL
    SELECT 'subcategory', [id IS NULL, category_id IS NULL], [subcategory_desc]
    FROM retail_subcategory
    UNION ALL
    SELECT 'product', [id IS NULL, subcategory_id IS NULL], [product_desc] FROM retail_product
    UNION ALL
    SELECT 'customer', [id IS NULL],
        [customer_first_name, customer_middle_name, customer_last_name, customer_address]
    FROM retail_customer
    UNION ALL
    SELECT 'sales', [
        id IS NULL, store_id IS NULL, product_id IS NULL, customer_id IS NULL,
        transaction_time IS NULL, quantity IS NULL, amount IS NULL, discount IS NULL
    ], [] FROM retail_sales
),
headers (name, header) AS (
    VALUES ('country', 'ID,COUNTRY_DESC'),
        ('region', 'ID,COUNTRY_ID,REGION_DESC'),
        ('store', 'ID,REGION_ID,STORE_DESC'),
        ('category', 'ID,CATEGORY_DESC'),
        ('subcategory', 'ID,CATEGORY_ID,SUBCATEGORY_DESC'),
        ('product', 'ID,SUBCATEGORY_ID,PRODUCT_DESC'),
        (
            'customer',
            'ID,CUSTOMER_FIRST_NAME,CUSTOMER_MIDDLE_NAME,CUSTOMER_LAST_NAME,CUSTOMER_ADDRESS'
        ),
        ('sales', 'ID,STORE_ID,PRODUCT_ID,CUSTOMER_ID,TRANSACTION_TIME,QUANTITY,AMOUNT,DISCOUNT')
)
SELECT name || '_data.csv' AS extract_name, header, count(others_null) AS row_count,
    coalesce(
        sum(list_sum(others_null::INTEGER[]) + len([1 FOR t IN texts IF coalesce(t, '') = ''])), 0
    )::BIGINT AS empty_fields,
    coalesce(sum(list_sum([length(t) FOR t IN texts])), 0)::BIGINT AS text_chars
FROM headers LEFT JOIN records USING (name)
GROUP BY name, header
