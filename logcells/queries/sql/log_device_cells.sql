-- uses: log_events, json_objects, json_fields
SELECT event.line_id, item.item_no, event.row_key, 'device_' || own.key AS qualifier,
    field.filled AS item_value, own.filled AS device_value
FROM log_events AS event
JOIN json_objects AS item ON item.line_id = event.line_id AND item.section = 'item'
JOIN json_fields AS own ON own.line_id = event.line_id AND own.section = 'device'
LEFT JOIN json_fields AS field
    ON field.line_id = event.line_id AND field.section = 'item'
    AND field.item_no = item.item_no AND field.key = own.key
WHERE coalesce(field.filled, own.filled) IS NOT NULL
