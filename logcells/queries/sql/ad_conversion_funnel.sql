-- uses: ad_events
WITH users AS (
    SELECT advertiser, uid, min(event_time) FILTER (event_type = 'show') AS shown,
        list(event_time) FILTER (event_type = 'click') AS clicks,
        list(event_time) FILTER (event_type = 'install') AS installs,
        list(event_time) FILTER (event_type = 'pay') AS payments
    FROM ad_events
    WHERE uid <> '' AND advertiser <> ''
    GROUP BY ALL
),
to_click AS (SELECT *, list_min([t FOR t IN clicks IF t >= shown]) AS clicked FROM users),
to_install AS (
    SELECT *, list_min([t FOR t IN installs IF t >= clicked]) AS installed FROM to_click
),
to_pay AS (SELECT *, list_min([t FOR t IN payments IF t >= installed]) AS paid FROM to_install)
SELECT advertiser, count(shown) AS shown_users, count(clicked) AS clicked_users,
    count(installed) AS installed_users, count(paid) AS paid_users
FROM to_pay
GROUP BY advertiser
