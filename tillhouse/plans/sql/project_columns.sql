SELECT * EXCLUDE (extracted_at) FROM customer_delta
