SELECT * EXCLUDE (extracted_at) FROM sales_delta QUALIFY extracted_at = max(extracted_at) OVER ()
