-- Item texts as their words joined by single spaces.
WITH clean AS (
    SELECT raw_row_id,
        nullif(array_to_string(regexp_extract_all(COLUMNS('^item_'), '[^ \t-\r]+'), ' '), '')
    FROM repaired_texts
)
SELECT clean.*,
    clean.item_name IS DISTINCT FROM raw.item_name
        OR clean.item_description IS DISTINCT FROM raw.item_description AS was_changed
FROM clean
JOIN raw_purchase_orders AS raw USING (raw_row_id)
