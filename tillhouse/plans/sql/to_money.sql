SELECT file_name, line_no,
    if(f[7] IS NULL, NULL, string_split(line_text, ',')[7]) AS text, amount AS money FROM sales_lines WHERE faulty_field IS NULL
