-- uses: ad_events
SELECT *, click_count / nullif(show_count, 0) AS click_rate
FROM (
    SELECT event_time::DATE AS event_day, depth,
        CASE WHEN depth >= 1 THEN advertiser END AS advertiser,
        CASE WHEN depth >= 2 THEN ad_plan END AS ad_plan,
        CASE WHEN depth >= 3 THEN ad_group END AS ad_group,
        CASE WHEN depth >= 4 THEN creative END AS creative,
        count(*) FILTER (NOT counts) AS invalid_events,
        count(*) FILTER (counts AND event_type = 'show') AS show_count,
        count(*) FILTER (counts AND event_type = 'click') AS click_count,
        count(*) FILTER (counts AND event_type = 'install') AS install_count,
        count(DISTINCT uid) FILTER (counts AND uid <> '') AS user_count
    FROM (
        SELECT *, valid_flag IS DISTINCT FROM '0' AS counts, unnest([0, 1, 2, 3, 4]) AS depth
        FROM ad_events
    )
    GROUP BY ALL
)
