SELECT p.id, subcategory_id, subcategory_key, product_desc, extracted_at AS appended_at
FROM (FROM retail_product UNION ALL BY NAME FROM product_delta) p
JOIN loaded_subcategory s ON s.id = p.subcategory_id
WHERE p.id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY p.id ORDER BY extracted_at NULLS FIRST) = 1
