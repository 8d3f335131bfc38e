-- One row per member of those objects; "filled" is its text unless that is blank.
-- uses: json_objects
SELECT line_id, section, item_no, member.key AS key, member.type AS kind,
    member.value ->> '$' AS text,
    CASE WHEN regexp_matches(text, '[^\t-\r\x1c-\x1f\pZ]|[\x{a0}\x{2007}\x{202f}]') THEN text
    END AS filled
FROM json_objects, json_each(object) AS member
