-- uses: current_cells, salted_keys
SELECT row_key, qualifier, key_time AS event_time, cell_value
FROM current_cells JOIN salted_keys USING (row_key)
WHERE key_time >= TIMESTAMP '2025-03-03 06:00:00' AND key_time < TIMESTAMP '2025-03-04 18:00:00'
