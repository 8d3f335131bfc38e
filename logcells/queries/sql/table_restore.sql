SELECT row_key, qualifier,
    CASE WHEN restored_value IS NULL THEN 'delete' ELSE 'revert' END AS change_kind,
    current_value, restored_value
FROM (
    SELECT row_key, qualifier, arg_max(cell_value, (written_at, cell_value)) AS current_value,
        arg_max(cell_value, (written_at, cell_value))
            FILTER (written_at <= TIMESTAMP '2025-03-05 00:00:00') AS restored_value
    FROM stored_cells
    GROUP BY ALL
)
WHERE restored_value IS DISTINCT FROM current_value
