WITH cells AS (
    -- Joining each table to one marker row keeps the columns of an empty table in the result.
    SELECT 'retail_country' AS table_name, * FROM (
        SELECT COLUMNS(t.*)::VARCHAR
        FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS n FROM retail_country) t ON true
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL SELECT 'retail_region', * FROM (
        SELECT COLUMNS(t.*)::VARCHAR
        FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS n FROM retail_region) t ON true
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL SELECT 'retail_store', * FROM (
        SELECT COLUMNS(t.*)::VARCHAR
        FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS n FROM retail_store) t ON true
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL SELECT 'retail_category', * FROM (
        SELECT COLUMNS(t.*)::VARCHAR
        FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS n FROM retail_category) t ON true
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL SELECT 'retail_subcategory', * FROM (
        SELECT COLUMNS(t.*)::VARCHAR
        FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS n FROM retail_subcategory) t ON true
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL SELECT 'retail_product', * FROM (
        SELECT COLUMNS(t.*)::VARCHAR
        FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS n FROM retail_product) t ON true
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL SELECT 'retail_customer', * FROM (
        SELECT COLUMNS(t.*)::VARCHAR
        FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS n FROM retail_customer) t ON true
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL SELECT 'retail_sales', * FROM (
        SELECT COLUMNS(t.*)::VARCHAR
        FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS n FROM retail_sales) t ON true
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (n))))
),
frequencies AS (SELECT table_name, column_name, content, count(n) AS times FROM cells GROUP BY ALL)
SELECT table_name, column_name, sum(times)::BIGINT AS row_count,
    coalesce(max(times) FILTER (content IS NULL), 0) AS null_count,
    count(content) AS distinct_count,
    coalesce(max(times) FILTER (content IS NOT NULL), 0) AS top_count,
    if(regexp_matches(column_name, '_(desc|name|address)$'), max(length(content)), NULL)::INTEGER
        AS max_chars
FROM frequencies GROUP BY 1, 2
