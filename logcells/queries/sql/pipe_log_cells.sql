WITH checked AS (
    SELECT line_id, string_split(rtrim(raw_line, '|'), '|') AS fields,
        CASE
            WHEN len(fields) < 3 THEN 'too_few_fields'
            WHEN fields[1] = '' THEN 'empty_key'
            ELSE 'accepted'
        END AS verdict
    FROM pipe_log_lines
)
SELECT line_id, verdict,
    CASE WHEN verdict = 'accepted' THEN fields[1] END AS row_key,
    CASE WHEN verdict = 'accepted' THEN 'ext' END AS col_family,
    CASE WHEN verdict = 'accepted' THEN fields[2] END AS qualifier,
    CASE WHEN verdict = 'accepted' THEN fields[3] END AS cell_value
FROM checked
