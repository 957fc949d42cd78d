WITH centred AS (
    SELECT subcategory_id, product_id,
        ln(amount::DOUBLE / quantity) - avg(ln(amount::DOUBLE / quantity)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM retail_sales f JOIN known_product p ON p.id = f.product_id
    WHERE quantity > 0 AND amount > 0 AND subcategory_id IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
)
SELECT subcategory_id, count(*) AS sale_count, count(DISTINCT product_id) AS product_count,
    if(sum(x * x) >= 0.000001, sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred GROUP BY subcategory_id
