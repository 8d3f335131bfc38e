-- uses: log_events
SELECT *, event_count / sum(event_count) OVER (PARTITION BY event_day) AS day_share
FROM (
    SELECT event_time::DATE AS event_day,
        coalesce(filled_data['v2'], filled_data['v'], '') AS sdk_version,
        count(DISTINCT raw_line) AS event_count, count(DISTINCT filled['tid']) AS device_count
    FROM log_events
    GROUP BY ALL
)
