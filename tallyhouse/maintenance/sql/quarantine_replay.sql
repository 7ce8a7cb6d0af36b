-- What becomes of each corrected row.
WITH winners AS (
    SELECT *
    FROM po_corrections
    QUALIFY row_number() OVER (PARTITION BY raw_row_id, column_name ORDER BY corrected_at DESC, correction_id DESC) = 1
), corrected AS (
    SELECT raw_row_id, count(correction_id)::INTEGER AS corrected_cells,
        map_from_entries(list((column_name, if(correction_id IS NULL, value, new_value)))) AS cells
    FROM raw_cells
    LEFT JOIN winners USING (raw_row_id, column_name)
    GROUP BY raw_row_id
    HAVING corrected_cells > 0
), edited AS (
    SELECT raw_row_id, cells[alias(COLUMNS(raw.* EXCLUDE (raw_row_id)))]
    FROM raw_purchase_orders AS raw
    JOIN corrected USING (raw_row_id)
), judged AS (
    WITH raw_purchase_orders AS (SELECT * FROM edited)
    SELECT * FROM $staging_purchase_orders UNION ALL BY NAME SELECT * FROM $staging_rejected_rows
)
SELECT raw_row_id, corrected_cells,
    if(earlier.reason IS NULL,
        if(judged.reason IS NULL, 'still_accepted', 'broken'),
        if(judged.reason IS NULL, 'recovered', 'still_rejected')) AS outcome,
    judged.reason, creation_date, department_name, quantity, total_price
FROM corrected
JOIN judged USING (raw_row_id)
LEFT JOIN staging_rejected_rows AS earlier USING (raw_row_id)
