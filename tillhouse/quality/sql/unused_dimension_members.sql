WITH used_store AS (FROM known_store WHERE id IN (SELECT store_id FROM retail_sales)),
used_region AS (FROM known_region WHERE id IN (SELECT region_id FROM used_store)),
used_product AS (FROM known_product WHERE id IN (SELECT product_id FROM retail_sales)),
used_subcategory AS (FROM known_subcategory WHERE id IN (SELECT subcategory_id FROM used_product))
SELECT 'store' AS entity, id, 0::BIGINT AS child_count
FROM known_store ANTI JOIN used_store USING (id)
UNION ALL
SELECT 'product', id, 0 FROM known_product ANTI JOIN used_product USING (id)
UNION ALL
SELECT 'customer', id, 0 FROM known_customer m ANTI JOIN retail_sales u ON u.customer_id = m.id
UNION ALL
SELECT 'region', id, (SELECT count(*) FROM known_store WHERE region_id = m.id)
FROM known_region m ANTI JOIN used_region USING (id)
UNION ALL
SELECT 'country', id, (SELECT count(*) FROM known_region WHERE country_id = m.id)
FROM known_country m ANTI JOIN used_region u ON u.country_id = m.id
UNION ALL
SELECT 'subcategory', id, (SELECT count(*) FROM known_product WHERE subcategory_id = m.id)
FROM known_subcategory m ANTI JOIN used_subcategory USING (id)
UNION ALL
SELECT 'category', id, (SELECT count(*) FROM known_subcategory WHERE category_id = m.id)
FROM known_category m ANTI JOIN used_subcategory u ON u.category_id = m.id
