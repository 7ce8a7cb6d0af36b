-- The feed's figures per day of change.
SELECT changed_at::DATE AS change_day, count(DISTINCT feed_row_id) AS message_count,
    count(*) - message_count AS redelivered_count,
    count(DISTINCT feed_row_id) FILTER (is_rejected) AS rejected_count,
    count(DISTINCT feed_row_id) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_count,
    rejected_count / message_count AS reject_rate
FROM po_line_feed
JOIN stream_staging USING (feed_row_id)
GROUP BY 1
