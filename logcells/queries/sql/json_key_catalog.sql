-- uses: log_events, json_fields
SELECT section, key AS key_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS entry_count, count(*) - count(field.filled) AS blank_count,
    min(event_time)::DATE AS first_day, max(event_time)::DATE AS last_day
FROM json_fields AS field JOIN log_events USING (line_id)
WHERE section <> 'data'
GROUP BY ALL
