-- uses: checked_lines
SELECT line_id, verdict FROM checked_lines
