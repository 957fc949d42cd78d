WITH priced AS (
    SELECT id, store_id, product_id,
        ((amount * 200)::HUGEINT + quantity) // (2 * quantity::HUGEINT) AS cents
    FROM retail_sales WHERE product_id IS NOT NULL AND quantity > 0 AND amount > 0
),
medians AS (
    SELECT product_id, list(cents ORDER BY cents)[(count(*) + 1) // 2] AS median_cents
    FROM priced GROUP BY product_id HAVING count(*) >= 10
)
SELECT id, store_id, product_id, (cents::DECIMAL(20, 0) * 0.01)::DECIMAL(20, 2) AS unit_price,
    (median_cents::DECIMAL(20, 0) * 0.01)::DECIMAL(20, 2) AS median_price
FROM priced JOIN medians USING (product_id)
WHERE cents > 3 * median_cents OR 3 * cents < median_cents
