WITH bridge AS (
    SELECT row_number() OVER (ORDER BY f.id) AS id,
        f.id AS sales_id, store_id, region_id, country_id
    FROM known_sales f JOIN store_chains USING (store_id)
)
SELECT b.id, b.sales_id, f.sales_key, b.store_id, s.store_key,
    b.region_id, r.region_key, b.country_id, c.country_key
FROM bridge b
FULL JOIN loaded_sales f ON f.id = b.sales_id
FULL JOIN loaded_store s ON s.id = b.store_id
FULL JOIN loaded_region r ON r.id = b.region_id
FULL JOIN loaded_country c ON c.id = b.country_id
