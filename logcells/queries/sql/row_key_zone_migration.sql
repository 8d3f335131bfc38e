-- uses: current_cells, salted_keys
WITH timed AS (
    SELECT *, try_strptime(cell_value, '%Y-%m-%dT%H:%M:%S') AS cell_time
    FROM current_cells LEFT JOIN salted_keys USING (row_key)
)
SELECT timed.row_key AS old_row_key, qualifier,
    CASE
        WHEN key_time < TIMESTAMP '9999-12-31 16:00:00'
        THEN key_hash[1:2] || strftime(key_time + INTERVAL 8 HOUR, '|%Y-%m-%d %H:%M:%S:%g|')
            || key_hash[3:8]
        ELSE timed.row_key
    END AS row_key,
    CASE
        WHEN key_time IS NOT NULL AND qualifier = 'time'
            AND strftime(cell_time, '%Y-%m-%dT%H:%M:%S') = timed.cell_value
            AND year(cell_time) >= 1 AND cell_time < TIMESTAMP '9999-12-31 16:00:00'
        THEN strftime(cell_time + INTERVAL 8 HOUR, '%Y-%m-%dT%H:%M:%S')
        ELSE timed.cell_value
    END AS cell_value
FROM timed
