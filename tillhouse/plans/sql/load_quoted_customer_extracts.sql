WITH matched AS (
    SELECT file_name, line_no,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS fields
    FROM landed_lines
    WHERE entity = 'customer' AND line_no > 1
        AND regexp_full_match(line_text || ',', repeat('("(?:[^"]|"")*"|[^,"]*),', 5))
),
unquoted AS (
    SELECT file_name, line_no,
        [nullif(if(t LIKE '"%', replace(t[2:-2], '""', '"'), t), '') FOR t IN fields] AS v
    FROM matched
)
SELECT file_name, line_no, try_cast(v[1] AS BIGINT) AS id, v[2] AS customer_first_name,
    v[3] AS customer_middle_name, v[4] AS customer_last_name, v[5] AS customer_address
FROM unquoted WHERE v[1] IS NULL OR regexp_full_match(v[1], '-?[0-9]{1,18}')
