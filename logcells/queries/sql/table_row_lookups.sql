-- uses: table_wide_rows
SELECT row_key, cells, coalesce(column_count, 0) AS column_count, last_written_at
FROM (SELECT DISTINCT row_key FROM cell_records WHERE row_key IS NOT NULL)
LEFT JOIN table_wide_rows USING (row_key)
