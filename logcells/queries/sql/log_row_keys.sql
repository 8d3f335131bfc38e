-- uses: log_events
SELECT line_id, identity_text, identity_hash, identity_hash[1:2] AS salt, row_key FROM log_events
