SELECT concat(
    id, ',', store_id, ',', product_id, ',', customer_id, ',',
    replace(strftime(transaction_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), ',',
    quantity, ',', amount, ',', discount
) AS line_text
FROM retail_sales
