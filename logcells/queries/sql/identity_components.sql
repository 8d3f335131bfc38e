-- uses: log_events, json_fields
WITH RECURSIVE nodes AS (
    SELECT line_id, key[1] || ':' || filled AS node
    FROM json_fields
    WHERE section = 'ext' AND key IN ('uid', 'uid2', 'tid', 'tid2') AND filled IS NOT NULL
        AND line_id IN (SELECT line_id FROM log_events)
),
links AS MATERIALIZED (
    SELECT DISTINCT a.node AS a, b.node AS b FROM nodes AS a JOIN nodes AS b USING (line_id)
),
reached AS (
    SELECT a AS node, a AS origin FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = node WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT node, min(origin) AS component FROM reached GROUP BY node)
