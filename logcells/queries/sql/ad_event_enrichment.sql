-- uses: ad_events
WITH cells AS (
    SELECT ad_event_id, qualifier, arg_max(cell_value, (written_at, cell_value)) AS cell_value,
        max(written_at) AS newest
    FROM ad_events JOIN stored_cells ON row_key = uid AND written_at <= event_time
    GROUP BY ALL
),
profiles AS (
    SELECT ad_event_id, map_from_entries(list((qualifier, cell_value) ORDER BY qualifier)) AS found,
        max(newest) AS profile_at
    FROM cells
    GROUP BY ALL
)
SELECT ad_event_id, coalesce(found, MAP {}) AS profile, profile_at
FROM ad_events LEFT JOIN profiles USING (ad_event_id)
