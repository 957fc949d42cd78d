WITH totals AS (
    SELECT CASE grouping(s.category_id, p.subcategory_id, f.product_id)
            WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory' WHEN 3 THEN 'category' ELSE 'all'
        END AS level,
        s.category_id, p.subcategory_id, f.product_id,
        sum(quantity)::BIGINT AS total_quantity, sum(amount)::DECIMAL(20, 2) AS total_amount
    FROM retail_sales f
    LEFT JOIN known_product p ON p.id = f.product_id
    LEFT JOIN known_subcategory s ON s.id = p.subcategory_id
    GROUP BY ROLLUP (s.category_id, p.subcategory_id, f.product_id)
    HAVING count(*) > 0
)
SELECT *,
    if(level = 'all', NULL, total_amount::DOUBLE / nullif(sum(total_amount) OVER siblings, 0))
        AS parent_share
FROM totals
WINDOW siblings AS (
    PARTITION BY level,
        if(level = 'category', NULL, category_id), if(level = 'product', subcategory_id, NULL)
)
