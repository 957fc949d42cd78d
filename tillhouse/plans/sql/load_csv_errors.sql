SELECT file_name, line_no, line_text,
    CASE
        WHEN faulty_field = 0 THEN 'field_count'
        WHEN f[faulty_field] IS NULL THEN 'missing_value'
        ELSE 'bad_value'
    END AS reason,
    [
        'id', 'store_id', 'product_id', 'customer_id',
        'transaction_time', 'quantity', 'amount', 'discount'
    ][faulty_field] AS column_name,
    count(*) OVER (PARTITION BY file_name) AS bad_lines
FROM sales_lines WHERE faulty_field IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
