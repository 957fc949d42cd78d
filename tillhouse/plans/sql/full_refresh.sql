SELECT * EXCLUDE (extracted_at) FROM product_delta QUALIFY extracted_at = max(extracted_at) OVER ()
