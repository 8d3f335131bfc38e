-- uses: table_wide_rows
SELECT row_key, cells['tid'] AS tid, cells['tid2'] AS tid2, cells['uid'] AS uid,
    cells['uid2'] AS uid2, cells['ak'] AS ak, cells['adGroup'] AS ad_group,
    cells['adLocation'] AS ad_location, cells['adPlan'] AS ad_plan,
    cells['advertiser'] AS advertiser, cells['redirectAppId'] AS redirect_app_id,
    cells['ccode'] AS ccode, cells['creative'] AS creative, cells['flowOwner'] AS flow_owner,
    cells['production'] AS production, cells['valid'] AS valid_flag, cells['time'] AS time_text,
    cells['type'] AS event_type
FROM table_wide_rows
WHERE cells['time'] IS NOT NULL
