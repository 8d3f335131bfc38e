-- uses: table_wide_rows, salted_keys
WITH hashed AS (
    SELECT *,
        concat(cells['uid'], '|', cells['uid2'], '|', cells['tid'], '|', cells['tid2'], '|')
            || cells['type'] AS identity_text,
        length(regexp_replace(identity_text, '[^\x{0}-\x{ffff}]', '..', 'g')) AS utf16_units,
        CASE
            WHEN key_time IS NOT NULL AND cells['time'] IS NOT NULL
                AND coalesce(cells['uid'], cells['uid2'], cells['tid'], cells['tid2']) IS NOT NULL
            THEN md5(unhex(left(hex(identity_text), 2 * utf16_units)))[1:8]
        END AS expected_hash
    FROM table_wide_rows LEFT JOIN salted_keys USING (row_key)
)
SELECT row_key,
    CASE
        WHEN key_time IS NULL THEN 'unsalted'
        WHEN expected_hash IS NULL THEN 'incomplete'
        WHEN expected_hash <> key_hash THEN 'hash_mismatch'
        WHEN cells['time'] <> strftime(key_time, '%Y-%m-%dT%H:%M:%S') THEN 'time_mismatch'
        ELSE 'ok'
    END AS verdict,
    expected_hash
FROM hashed
