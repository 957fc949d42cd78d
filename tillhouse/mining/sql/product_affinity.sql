WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
    count(*) / a.baskets AS confidence_a, count(*) / b.baskets AS confidence_b,
    count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON b.basket = a.basket AND b.product_id > a.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 5
