-- Each JSON line with its verdict and the fields that keys and reports need.
-- uses: json_documents, json_fields
WITH members AS (
    SELECT line_id,
        map_from_entries(list((key, text)) FILTER (section = 'data')) AS data,
        map_from_entries(list((key, text)) FILTER (section = 'device')) AS device,
        map_from_entries(list((key, text)) FILTER (section = 'ext' AND key <> 'list')) AS ext,
        map_from_entries(list((key, filled)) FILTER (section = 'data')) AS filled_data,
        map_from_entries(list((key, filled)) FILTER (section = 'ext')) AS filled
    FROM json_fields
    GROUP BY line_id
),
timed AS (
    SELECT *,
        CASE
            WHEN json_type(doc, '$.ti') = 'DOUBLE'
                THEN TRY_CAST(trunc((doc ->> '$.ti')::DOUBLE) AS BIGINT)
            WHEN regexp_full_match(doc ->> '$.ti', '[-+]?[0-9]+')
                THEN TRY_CAST(doc ->> '$.ti' AS BIGINT)
        END AS millis
    FROM json_documents
)
SELECT *,
    epoch_ms(CASE WHEN millis BETWEEN -62135596800000 AND 253402300799999 THEN millis END)
        AS event_time,
    coalesce(filled['uid'], filled['uid2'], filled['tid'], filled['tid2']) AS user_key,
    CASE
        WHEN NOT regexp_matches(raw_line, '[^\t-\r\x1c-\x1f\pZ]|[\x{a0}\x{2007}\x{202f}]')
            THEN 'blank_line'
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
        WHEN event_time IS NULL THEN 'no_time'
        WHEN json_type(doc, '$.data.ext') IS DISTINCT FROM 'OBJECT' THEN 'no_ext'
        WHEN json_type(doc, '$.data.ext.list') IS NULL THEN 'no_list'
        WHEN user_key IS NULL THEN 'no_identity'
        WHEN filled['type'] IS NULL THEN 'no_type'
        WHEN json_type(doc, '$.data.ext.list') <> 'ARRAY' THEN 'bad_list'
        WHEN json_type(doc, '$.data.device') <> 'OBJECT' THEN 'bad_device'
        ELSE 'accepted'
    END AS verdict
FROM timed
LEFT JOIN members USING (line_id)
