-- uses: log_events
WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_key ORDER BY event_time) AS gap
    FROM (
        SELECT DISTINCT raw_line, user_key, event_time, item_count, ext['type'] AS event_type
        FROM log_events
    )
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_key ORDER BY event_time) AS session_no
    FROM gaps
)
SELECT user_key, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count, sum(item_count)::BIGINT AS item_count,
    count(DISTINCT event_type) AS type_count
FROM numbered
GROUP BY user_key, session_no
