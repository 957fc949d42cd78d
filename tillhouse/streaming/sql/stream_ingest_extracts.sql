SELECT file_name, count(*) - count(faulty_field) AS staged_lines,
    count(faulty_field) AS rejected_lines,
    coalesce(sum(amount) FILTER (faulty_field IS NULL), 0)::DECIMAL(20, 2) AS staged_amount
FROM sales_lines GROUP BY file_name
