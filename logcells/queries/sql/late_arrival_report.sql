-- uses: log_events
SELECT modified_at::DATE AS arrival_day, event_time::DATE AS event_day,
    (modified_at::DATE - event_time::DATE)::INTEGER AS days_late, count(*) AS line_count,
    count(DISTINCT row_key) AS row_count, count(DISTINCT file_path) AS file_count
FROM log_events JOIN log_files USING (file_path)
GROUP BY ALL
