-- Every message of the feed, staged or rejected.
WITH rejected AS (
    WITH raw_purchase_orders AS (SELECT * FROM feed_as_raw)
    SELECT raw_row_id AS feed_row_id, reason FROM $staging_rejected_rows
)
SELECT feed_row_id, reason IS NOT NULL AS is_rejected, reason,
    creation_date, department_name, supplier_code, item_name, quantity, total_price
FROM (SELECT * FROM accepted_messages UNION ALL BY NAME SELECT * FROM rejected)
