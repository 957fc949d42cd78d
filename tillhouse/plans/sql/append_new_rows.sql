WITH opening AS (
    -- The full extract or, if that is empty, the whole first delivery.
    SELECT *, NULL::TIMESTAMP AS appended_at FROM retail_customer
    UNION ALL
    SELECT * FROM customer_delta WHERE NOT EXISTS (FROM retail_customer)
    QUALIFY extracted_at = min(extracted_at) OVER ()
)
SELECT * FROM opening
UNION ALL
SELECT * FROM customer_delta WHERE id NOT IN (SELECT id FROM opening)
QUALIFY extracted_at = min(extracted_at) OVER (PARTITION BY id)
