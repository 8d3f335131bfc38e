-- uses: log_events, json_objects, json_fields
WITH shared AS (
    SELECT line_id, 0 AS group_no, key AS qualifier, filled AS cell_value
    FROM json_fields WHERE section = 'ext' AND key <> 'list'
    UNION ALL SELECT line_id, 2, 'time', strftime(event_time, '%Y-%m-%dT%H:%M:%S') FROM log_events
    UNION ALL SELECT line_id, 3, 'ip', coalesce(ext['ip'], '') FROM log_events
    UNION ALL SELECT line_id, 4, 'sdkVersion', filled_data['v'] FROM log_events
    UNION ALL SELECT line_id, 5, 'sdkVersion', filled_data['v2'] FROM log_events
),
cells AS (
    SELECT line_id, item_no, group_no, qualifier, cell_value
    FROM json_objects JOIN shared USING (line_id) WHERE section = 'item'
    UNION ALL
    SELECT line_id, item_no, 1, 'list_' || key, filled FROM json_fields WHERE section = 'item'
    UNION ALL
    SELECT line_id, item.item_no, 6, 'device_' || key, item.filled
    FROM json_fields AS item JOIN json_fields AS device USING (line_id, key)
    WHERE item.section = 'item' AND device.section = 'device'
)
SELECT line_id, item_no, group_no, row_key, qualifier, cell_value
FROM cells JOIN log_events USING (line_id)
WHERE cell_value IS NOT NULL
