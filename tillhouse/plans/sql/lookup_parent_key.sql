SELECT p.id, subcategory_id, subcategory_key, product_desc
FROM retail_product p JOIN loaded_subcategory s ON s.id = p.subcategory_id
