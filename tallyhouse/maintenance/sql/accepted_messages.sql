-- The staged form of the feed's accepted messages.
WITH raw_purchase_orders AS (SELECT * FROM feed_as_raw)
SELECT staged.*, feed_row_id, changed_at
FROM $staging_purchase_orders AS staged
JOIN feed_messages ON feed_row_id = raw_row_id
