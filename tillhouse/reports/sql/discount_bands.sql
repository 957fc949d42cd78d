SELECT store_id, strftime(transaction_time, '%Y-%m') AS year_month,
    CASE
        WHEN coalesce(amount, 0) <= 0 THEN 'not_priced'
        WHEN coalesce(discount, 0) <= 0 THEN 'none'
        WHEN discount <= amount * 0.05 THEN 'up_to_5'
        WHEN discount <= amount * 0.10 THEN 'up_to_10'
        ELSE 'over_10'
    END AS band,
    count(*) AS sale_count, sum(coalesce(amount, 0))::DECIMAL(20, 2) AS gross_amount,
    sum(coalesce(discount, 0))::DECIMAL(20, 2) AS total_discount,
    sum(coalesce(amount, 0) - coalesce(discount, 0))::DECIMAL(20, 2) AS net_amount
FROM retail_sales GROUP BY 1, 2, 3
