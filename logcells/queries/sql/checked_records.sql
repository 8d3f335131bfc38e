-- Each keyed record, flat, with its verdict.
SELECT record_id, row_key, cell.qualifier AS qualifier, cell.cell_value AS cell_value,
    CASE
        WHEN coalesce(row_key, '') = '' THEN 'empty_key'
        WHEN cell.col_family IS DISTINCT FROM 'ext' THEN 'bad_family'
        WHEN cell.qualifier IS NULL OR cell.cell_value IS NULL THEN 'null_field'
        ELSE 'accepted'
    END AS verdict
FROM cell_records
