WITH worded AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeated_windows AS (
    SELECT doc_id, place FROM windows
    WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM repeated_windows)
    GROUP BY doc_id
),
text_lines AS (
    SELECT *, regexp_replace(
                  regexp_replace(lower(line), '[^\p{L}\p{Nd}]+', '', 'g'), '\p{Nd}', '0', 'g'
              ) AS normalised
    FROM (
        SELECT doc_id, source, of_host, unnest(string_split(text, chr(10))) AS line
        FROM (SELECT *, count(*) OVER (PARTITION BY source) AS of_host FROM worded)
    )
),
judged_lines AS (
    SELECT *, normalised != ''
              AND (with_line > 10 OR with_line >= 4 AND with_line > 0.1 * of_host) AS removed
    FROM (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) AS with_line
        FROM text_lines
    )
),
line_counts AS (
    SELECT doc_id,
           count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
           count(*) FILTER (removed) AS n_lines_removed,
           sum(length(line) + 1) FILTER (removed) AS chars_removed
    FROM (SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word FROM judged_lines)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           n_dup_lines,
           coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
           len(words) < 50 OR 2 * coalesce(repeats.n_repeat_words, 0) > len(words) AS base_failed,
           n_lines_removed,
           coalesce(length(text) - chars_removed < greatest(100, 0.25 * length(text)), false)
               AS depleted
    FROM worded JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR depleted) AS kept, n_lines_removed, depleted
FROM measured
