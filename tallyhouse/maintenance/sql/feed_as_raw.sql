-- The feed's messages in the shape of raw rows.
SELECT feed_row_id AS raw_row_id, * EXCLUDE (feed_row_id, changed_at, received_at) FROM feed_messages
