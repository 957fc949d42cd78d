WITH latest AS (FROM product_versions QUALIFY delivery = max(delivery) OVER (PARTITION BY id))
SELECT o.subcategory_id AS old_subcategory_id, l.subcategory_id AS new_subcategory_id,
    strftime(transaction_time, '%Y-%m') AS year_month,
    count(DISTINCT product_id) AS product_count, count(*) AS sale_count,
    sum(amount)::DECIMAL(20, 2) AS moved_amount
FROM retail_sales f
JOIN known_product o ON o.id = f.product_id
JOIN latest l ON l.id = f.product_id
WHERE o.subcategory_id IS DISTINCT FROM l.subcategory_id
GROUP BY 1, 2, 3
