-- uses: log_events, json_objects, json_fields
SELECT line_id, item_no, list_index,
    coalesce(map_from_entries(list((key, text)) FILTER (key IS NOT NULL)), MAP {}) AS item_fields
FROM json_objects
LEFT JOIN json_fields USING (line_id, section, item_no)
WHERE section = 'item' AND line_id IN (SELECT line_id FROM log_events)
GROUP BY line_id, item_no, list_index
