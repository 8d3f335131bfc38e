-- The objects of a line whose members matter: data, device, ext and the list items.
-- uses: json_documents
WITH candidates AS (
    SELECT line_id, 'data' AS section, NULL AS list_index, doc -> '$.data' AS object
    FROM json_documents
    UNION ALL
    SELECT line_id, 'device', NULL, doc -> '$.data.device' FROM json_documents
    UNION ALL
    SELECT line_id, 'ext', NULL, doc -> '$.data.ext' FROM json_documents
    UNION ALL
    SELECT line_id, 'item', generate_subscripts(elements, 1) - 1, unnest(elements)
    FROM (SELECT line_id, doc -> '$.data.ext.list[*]' AS elements FROM json_documents)
)
SELECT line_id, section, list_index::INTEGER AS list_index, object,
    (row_number() OVER (PARTITION BY line_id, section ORDER BY list_index) - 1)::INTEGER AS item_no
FROM candidates
WHERE json_type(object) = 'OBJECT'
