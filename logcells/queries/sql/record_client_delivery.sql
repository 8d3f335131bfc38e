-- Holds as long as no write had to be sent again.
-- uses: checked_records
SELECT row_key, 'ext' AS col_family, qualifier, cell_value, count(*) AS deliveries
FROM checked_records
WHERE verdict = 'accepted'
GROUP BY ALL
