-- The cells that a load of the keyed records holds.
-- uses: checked_records
SELECT row_key, qualifier, arg_max(cell_value, record_id) AS cell_value
FROM checked_records
WHERE verdict = 'accepted'
GROUP BY ALL
