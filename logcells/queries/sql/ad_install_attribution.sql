-- uses: ad_events
SELECT i.ad_event_id AS install_id, c.ad_event_id AS click_id, c.creative, c.flow_owner,
    date_diff('second', c.event_time, i.event_time) AS lag_seconds
FROM ad_events AS i
LEFT JOIN ad_events AS c
    ON c.event_type = 'click' AND c.valid_flag IS DISTINCT FROM '0'
    AND c.uid = i.uid AND c.uid <> ''
    AND c.redirect_app_id = i.redirect_app_id AND c.redirect_app_id <> ''
    AND date_diff('second', c.event_time, i.event_time) BETWEEN 0 AND 86400
WHERE i.event_type = 'install'
QUALIFY row_number() OVER (PARTITION BY install_id ORDER BY c.event_time DESC, click_id DESC) = 1
