-- Each JSON line with its parsed object; null if it is no object or repeats a key.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS doc FROM json_log_lines
),
repeating AS (
    SELECT line_id
    FROM parsed, json_tree(doc) AS node
    GROUP BY line_id, node.parent, node.key
    HAVING count(*) > 1
)
SELECT line_id, file_path, raw_line,
    CASE WHEN json_type(doc) = 'OBJECT' AND line_id NOT IN (FROM repeating) THEN doc END AS doc
FROM parsed
