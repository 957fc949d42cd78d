SELECT f.id, strftime(transaction_time, '%Y-%m') AS year_month, transaction_time,
    store_desc, region_desc, country_desc, product_desc, subcategory_desc, category_desc,
    customer_first_name, customer_last_name, quantity, amount, discount
FROM known_sales f
JOIN known_store s ON s.id = f.store_id
JOIN known_region r ON r.id = s.region_id
JOIN known_country n ON n.id = r.country_id
JOIN known_product p ON p.id = f.product_id
JOIN known_subcategory b ON b.id = p.subcategory_id
JOIN known_category g ON g.id = b.category_id
LEFT JOIN known_customer c ON c.id = f.customer_id
