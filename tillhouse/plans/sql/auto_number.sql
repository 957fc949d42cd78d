SELECT row_number() OVER (ORDER BY delivery, id) AS customer_key, id, extracted_at
FROM (FROM customer_versions QUALIFY delivery = min(delivery) OVER (PARTITION BY id))
QUALIFY customer_key > (SELECT count(*) FROM known_customer)
