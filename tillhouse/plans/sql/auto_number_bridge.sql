SELECT row_number() OVER (ORDER BY delivery, id) AS location_id, id AS sales_id,
    store_id, region_id, country_id, if(delivery > 0, extracted_at, NULL) AS appended_at
FROM (
    SELECT * FROM sales_versions JOIN store_chains USING (store_id)
    QUALIFY delivery = min(delivery) OVER (PARTITION BY id)
)
