WITH RECURSIVE links AS (
    SELECT a.product_id AS sender, b.product_id AS receiver,
        count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS part
    FROM basket_items a JOIN basket_items b ON b.basket = a.basket AND b.product_id <> a.product_id
    GROUP BY 1, 2
),
products AS (SELECT sender AS product_id, count(*) AS neighbour_count FROM links GROUP BY 1),
scores (iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / (SELECT count(*) FROM products) FROM products
    UNION ALL
    SELECT iteration + 1, receiver,
        0.15 / (SELECT count(*) FROM products) + 0.85 * sum(score * part)
    FROM scores JOIN links ON sender = product_id
    WHERE iteration < 20 GROUP BY 1, 2
)
SELECT product_id, neighbour_count, score
FROM products JOIN scores USING (product_id) WHERE iteration = 20
