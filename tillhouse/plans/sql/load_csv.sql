SELECT id, subcategory_id, nullif(product_desc, '') AS product_desc FROM retail_product
