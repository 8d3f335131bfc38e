-- uses: log_item_cells
SELECT line_id, item.item_no, row_key,
    list({'qualifier': qualifier, 'cell_value': cell_value}
        ORDER BY qualifier, cell.item_no, group_no) AS cols
FROM (SELECT DISTINCT line_id, item_no FROM log_item_cells) AS item
JOIN log_item_cells AS cell USING (line_id)
WHERE cell.item_no <= item.item_no
GROUP BY ALL
