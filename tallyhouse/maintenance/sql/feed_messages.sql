-- The feed without redeliveries.
SELECT DISTINCT * FROM po_line_feed
