-- uses: salted_keys
WITH hashed AS (
    SELECT *, concat(uid, '|', uid2, '|', tid, '|', tid2, '|') || event_type AS identity_text,
        length(regexp_replace(identity_text, '[^\x{0}-\x{ffff}]', '..', 'g')) AS utf16_units,
        md5(unhex(left(hex(identity_text), 2 * utf16_units)))[1:8] AS digits
    FROM scan_requests
)
SELECT request_id, count(row_key) AS row_count, min(row_key) AS first_key, max(row_key) AS last_key
FROM hashed
LEFT JOIN salted_keys ON key_hash = digits
    AND coalesce(key_time >= from_time, true) AND coalesce(key_time < to_time, true)
GROUP BY request_id
