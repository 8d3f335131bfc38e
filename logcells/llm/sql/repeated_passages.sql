WITH bytes AS (
    SELECT doc_id, unnest(parts) AS byte, generate_subscripts(parts, 1) AS place, len(parts) AS size
    FROM (SELECT doc_id, regexp_extract_all(hex(text), '..') AS parts FROM documents)
),
windows AS (
    SELECT *,
        string_agg(byte, '') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING
        ) AS content
    FROM bytes
),
repeats AS (
    SELECT doc_id, byte, place,
        place + 99 <= size AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
            AS is_repeat
    FROM windows
),
covered AS (
    SELECT *,
        bool_or(is_repeat) OVER (in_text ROWS 99 PRECEDING) AS is_cut,
        bool_or(is_repeat) OVER (in_text ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows_cut
    FROM repeats
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (is_cut) AS n_removed,
    count(*) FILTER (is_cut AND follows_cut IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_cut), '')))
        AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
