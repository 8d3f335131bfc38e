WITH days AS (
    SELECT written_at::DATE AS backup_day, count(*) AS saved_versions
    FROM (SELECT DISTINCT * FROM stored_cells)
    GROUP BY ALL
),
restored AS (
    SELECT backup_day, saved_versions, row_key, qualifier,
        arg_max(cell_value, (written_at, cell_value)) AS cell_value
    FROM days JOIN stored_cells ON written_at::DATE <= backup_day
    GROUP BY ALL
)
SELECT backup_day, saved_versions, count(DISTINCT row_key) AS row_count, count(*) AS cell_count,
    bit_xor(('0x' || md5(concat_ws(chr(0), row_key, qualifier, cell_value))[1:15])::BIGINT)
        AS checksum
FROM restored
GROUP BY ALL
