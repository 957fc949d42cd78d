WITH accepted AS (SELECT * FROM sales_versions JOIN store_chains USING (store_id)),
earliest AS (FROM accepted QUALIFY delivery = min(delivery) OVER (PARTITION BY id)),
latest AS (FROM accepted QUALIFY delivery = max(delivery) OVER (PARTITION BY id))
SELECT row_number() OVER (ORDER BY e.delivery, e.id) AS location_key, e.id AS sales_id,
    e.store_id, l.store_key, e.region_id, l.region_key, e.country_id, l.country_key,
    true AS active_flag, e.extracted_at AS created_at, e.extracted_at AS updated_at
FROM earliest e JOIN latest l USING (id)
