SELECT id AS sales_id, store_id, region_id, country_id
FROM known_sales JOIN store_chains USING (store_id)
