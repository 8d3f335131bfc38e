-- The distinct ad records whose time is real and written exactly as expected.
SELECT DISTINCT *, try_strptime(time_text, '%Y-%m-%dT%H:%M:%S') AS event_time
FROM ad_records
WHERE strftime(event_time, '%Y-%m-%dT%H:%M:%S') = time_text AND year(event_time) >= 1
