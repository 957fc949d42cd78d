WITH RECURSIVE people AS (
    SELECT id, [
        nullif(trim(regexp_replace(lower(part), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), '')
        FOR part IN [
            customer_first_name, customer_middle_name, customer_last_name, customer_address
        ]
    ] AS p
    FROM known_customer
),
links AS (
    SELECT a.id AS one, b.id AS other
    FROM people a JOIN people b ON a.p[1] = b.p[1] AND a.p[3] = b.p[3]
    WHERE a.p[2] = b.p[2] OR a.p[4] = b.p[4]
),
reachable (id, other) AS (
    SELECT id, id FROM people
    UNION
    SELECT r.id, l.other FROM reachable r JOIN links l ON l.one = r.other
)
SELECT id, min(other) AS master_id, count(*) AS cluster_size FROM reachable GROUP BY id
