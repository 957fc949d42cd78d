SELECT p.id AS product_id, product_desc, subcategory_id, subcategory_desc,
    category_id, category_desc,
    CASE
        WHEN s.id IS NULL THEN 'no_subcategory' WHEN c.id IS NULL THEN 'no_category' ELSE 'complete'
    END AS chain_status
FROM known_product p
LEFT JOIN known_subcategory s ON s.id = p.subcategory_id
LEFT JOIN known_category c ON c.id = s.category_id
