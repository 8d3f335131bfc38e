-- uses: checked_lines, log_item_cells, pipe_log_cells, checked_records
WITH inputs AS (
    SELECT 'json' AS feed, file_path,
        CASE WHEN ends_with(file_path, '.log') THEN verdict ELSE 'not_scanned' END AS verdict, cells
    FROM checked_lines
    LEFT JOIN (SELECT line_id, count(*) AS cells FROM log_item_cells GROUP BY ALL) USING (line_id)
    UNION ALL
    SELECT 'pipe', file_path,
        CASE WHEN ends_with(file_path, 'log') THEN verdict ELSE 'not_scanned' END, 1
    FROM pipe_log_cells JOIN pipe_log_lines USING (line_id)
    UNION ALL
    SELECT 'records', '', verdict, 1 FROM checked_records
)
SELECT feed, file_path, verdict, count(*) AS input_count,
    coalesce(sum(cells) FILTER (verdict = 'accepted'), 0)::BIGINT AS cell_count
FROM inputs
GROUP BY ALL
