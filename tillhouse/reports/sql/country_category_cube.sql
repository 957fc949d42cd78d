WITH classed AS (
    SELECT r.country_id, c.category_id, year(transaction_time)::INTEGER AS sales_year,
        customer_id, amount
    FROM retail_sales f
    LEFT JOIN known_store s ON s.id = f.store_id
    LEFT JOIN known_region r ON r.id = s.region_id
    LEFT JOIN known_product p ON p.id = f.product_id
    LEFT JOIN known_subcategory c ON c.id = p.subcategory_id
)
SELECT grouping(country_id) = 0 AS by_country, grouping(category_id) = 0 AS by_category,
    grouping(sales_year) = 0 AS by_year, country_id, category_id, sales_year,
    count(*) AS sale_count, count(DISTINCT customer_id) AS customer_count,
    sum(amount)::DECIMAL(20, 2) AS total_amount
FROM classed GROUP BY CUBE (country_id, category_id, sales_year) HAVING count(*) > 0
