WITH purchases AS (
    SELECT product_id, customer_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM retail_sales WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY 1, 2 QUALIFY buyers >= 10
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
    count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM purchases a JOIN purchases b ON b.customer_id = a.customer_id AND b.product_id > a.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING 5 * count(*) >= a.buyers + b.buyers - count(*)
