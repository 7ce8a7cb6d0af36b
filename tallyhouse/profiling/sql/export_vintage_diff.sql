-- The row contents whose number of copies differs between the exports.
WITH contents AS (
    SELECT * EXCLUDE (is_new, raw_row_id),
        min(raw_row_id) FILTER (NOT is_new) AS old_row_id, min(raw_row_id) FILTER (is_new) AS new_row_id,
        count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
    FROM export_vintages
    GROUP BY ALL
)
SELECT old_row_id, new_row_id,
    CASE 0 WHEN old_count THEN 'added' WHEN new_count THEN 'removed' ELSE 'recounted' END AS change_kind,
    old_count, new_count, purchase_order_number, total_price
FROM contents
WHERE old_count <> new_count
