-- uses: current_cells, salted_keys
SELECT concat_ws('|', md5(qualifier[1] || ':' || cell_value), row_key[4:26], key_hash) AS row_key,
    'ext' AS col_family, qualifier, salted_keys.row_key AS cell_value
FROM current_cells JOIN salted_keys USING (row_key)
WHERE qualifier IN ('uid', 'uid2', 'tid', 'tid2')
    AND regexp_matches(cell_value, '[^\t-\r\x1c-\x1f\pZ]|[\xa0\x{2007}\x{202f}]')
