-- The accepted JSON lines with their identity, row key and number of items.
-- uses: checked_lines, json_objects
WITH items AS (
    SELECT line_id, count(*) FILTER (section = 'item') AS item_count FROM json_objects GROUP BY ALL
)
SELECT *,
    concat(ext['uid'], '|', ext['uid2'], '|', ext['tid'], '|', ext['tid2'], '|', ext['type'])
        AS identity_text,
    length(regexp_replace(identity_text, '[^\x{0}-\x{ffff}]', '..', 'g')) AS utf16_units,
    md5(unhex(left(hex(identity_text), 2 * utf16_units))) AS identity_hash,
    identity_hash[1:2] || strftime(event_time, '|%Y-%m-%d %H:%M:%S:%g|') || identity_hash[3:8]
        AS row_key
FROM checked_lines
JOIN items USING (line_id)
WHERE verdict = 'accepted'
