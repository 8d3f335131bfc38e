-- uses: current_cells
SELECT left(row_key, 2) AS key_prefix, count(DISTINCT row_key) AS row_count, count(*) AS cell_count,
    bit_xor(('0x' || md5(concat_ws(chr(0), row_key, qualifier, cell_value))[1:15])::BIGINT)
        AS checksum
FROM current_cells
GROUP BY ALL
