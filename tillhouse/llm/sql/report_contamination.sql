WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           unnest(range(len(words))) AS place
    FROM texts
),
ahead AS (
    SELECT *, list(word) OVER (
               PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
           ) AS next_words
    FROM placed
),
item_windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, len(next_words) AS size,
           array_to_string(next_words, ' ') AS phrase
    FROM ahead
    WHERE is_item AND len(next_words) = least(n_words, 10)
),
document_windows AS (
    SELECT id, place, array_to_string(next_words[:size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(next_words)
    WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT covered) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT id, item_id, unnest(range(place, place + size)) AS covered
        FROM document_windows JOIN item_windows USING (phrase)
    )
    GROUP BY id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
