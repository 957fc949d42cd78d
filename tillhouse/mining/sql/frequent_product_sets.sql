WITH pairs AS (
    SELECT a.basket, [a.product_id, b.product_id] AS products
    FROM basket_items a JOIN basket_items b ON b.basket = a.basket AND b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 10
),
triples AS (
    SELECT s.basket, list_append(s.products, i.product_id) AS products
    FROM pairs s JOIN basket_items i ON i.basket = s.basket AND i.product_id > s.products[2]
    QUALIFY count(*) OVER (PARTITION BY s.products, i.product_id) >= 10
),
quadruples AS (
    SELECT s.basket, list_append(s.products, i.product_id) AS products
    FROM triples s JOIN basket_items i ON i.basket = s.basket AND i.product_id > s.products[3]
    QUALIFY count(*) OVER (PARTITION BY s.products, i.product_id) >= 10
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size,
    count(*) AS basket_count
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY products
