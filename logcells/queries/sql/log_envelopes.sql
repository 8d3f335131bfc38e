-- uses: checked_lines
SELECT line_id, event_time, data['v'] AS v, data['v2'] AS v2,
    CASE json_type(doc, '$.data.device') WHEN 'OBJECT' THEN coalesce(device, MAP {}) END AS device,
    CASE WHEN json_type(doc, '$.data.ext') = 'OBJECT' THEN coalesce(ext, MAP {}) END AS ext
FROM checked_lines
WHERE verdict NOT IN ('blank_line', 'malformed', 'no_data', 'no_time')
