WITH placed AS (
    SELECT strftime(transaction_time, '%Y-%m') AS year_month,
        r.country_id, s.region_id, f.store_id, quantity, amount
    FROM retail_sales f
    LEFT JOIN known_store s ON s.id = f.store_id
    LEFT JOIN known_region r ON r.id = s.region_id
)
SELECT CASE grouping(country_id, region_id, store_id)
        WHEN 0 THEN 'store' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'all'
    END AS level,
    year_month, country_id, region_id, store_id, count(*) AS sale_count,
    sum(quantity)::BIGINT AS total_quantity, sum(amount)::DECIMAL(20, 2) AS total_amount
FROM placed GROUP BY year_month, ROLLUP (country_id, region_id, store_id)
