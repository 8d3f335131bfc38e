-- The stored row keys that are salted, with their time and hash digits.
SELECT DISTINCT row_key, row_key[1:2] || row_key[28:33] AS key_hash,
    try_strptime(row_key[4:26], '%Y-%m-%d %H:%M:%S:%g') AS key_time
FROM stored_cells
WHERE regexp_full_match(row_key, '[0-9a-f]{2}\|.{23}\|[0-9a-f]{6}')
    AND strftime(key_time, '%Y-%m-%d %H:%M:%S:%g') = row_key[4:26]
    AND year(key_time) >= 1
