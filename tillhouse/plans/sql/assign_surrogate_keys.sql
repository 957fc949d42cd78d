SELECT row_number() OVER (ORDER BY id) AS sales_key, id
FROM retail_sales WHERE id IS NOT NULL GROUP BY id
