-- uses: ad_events
WITH keyed AS (
    SELECT *, concat(uid, '|', uid2, '|', tid, '|', tid2, '|', event_type) AS identity_text,
        length(regexp_replace(identity_text, '[^\x{0}-\x{ffff}]', '..', 'g')) AS utf16_units,
        md5(unhex(left(hex(identity_text), 2 * utf16_units))) AS digits,
        digits[1:2] || strftime(event_time, '|%Y-%m-%d %H:%M:%S:000|') || digits[3:8] AS row_key
    FROM ad_events
),
cells AS (
    SELECT ad_event_id, row_key, qualifier, cell_value
    FROM keyed UNPIVOT (cell_value FOR qualifier IN (
        tid, tid2, uid, uid2, ak, ad_group AS adGroup, ad_location AS adLocation,
        ad_plan AS adPlan, advertiser, redirect_app_id AS redirectAppId, ccode, creative,
        flow_owner AS flowOwner, production, valid_flag AS "valid", time_text AS "time",
        event_type AS "type"
    ))
    WHERE regexp_matches(cell_value, '[^\t-\r\x1c-\x1f\pZ]|[\x{a0}\x{2007}\x{202f}]')
)
SELECT row_key, 'ext' AS col_family, qualifier, arg_max(cell_value, ad_event_id) AS cell_value
FROM cells
WHERE ad_event_id IN (
    SELECT ad_event_id
    FROM cells
    GROUP BY ad_event_id
    HAVING bool_or(qualifier = 'type') AND bool_or(qualifier IN ('uid', 'uid2', 'tid', 'tid2'))
)
GROUP BY row_key, qualifier
