-- What becomes of every export file.
WITH staged AS (
    WITH raw_purchase_orders AS (SELECT * EXCLUDE (file_id) FROM csv_raw_load)
    SELECT * FROM $staging_purchase_orders
)
SELECT file_id, status, count(raw.raw_row_id) AS raw_rows, count(staged.raw_row_id) AS staged_rows,
    raw_rows - staged_rows AS rejected_rows, sum(staged.total_price) AS total_spend
FROM csv_file_validation
LEFT JOIN csv_raw_load AS raw USING (file_id)
LEFT JOIN staged ON staged.raw_row_id = raw.raw_row_id
GROUP BY file_id, status
