SELECT file_name, line_no,
    if(f[5] IS NULL, NULL, string_split(line_text, ',')[5]) AS text, transaction_time AS time
FROM sales_lines WHERE faulty_field IS NULL
