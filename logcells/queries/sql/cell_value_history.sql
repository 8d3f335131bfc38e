WITH changes AS (
    SELECT row_key, qualifier, written_at, max(cell_value) AS held
    FROM stored_cells
    GROUP BY row_key, qualifier, written_at
    QUALIFY held IS DISTINCT FROM
        lag(held) OVER (PARTITION BY row_key, qualifier ORDER BY written_at)
)
SELECT row_key, qualifier, row_number() OVER cell AS period_no, held AS cell_value,
    written_at AS valid_from, lead(written_at) OVER cell AS valid_to
FROM changes
WINDOW cell AS (PARTITION BY row_key, qualifier ORDER BY written_at)
