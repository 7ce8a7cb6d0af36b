-- Nulls and repeats in the four keys.
WITH keys (key_name, parts) AS (
    SELECT 'raw_row', [raw_row_id::VARCHAR] FROM raw_purchase_orders
    UNION ALL SELECT 'order_line', [department_name, purchase_order_number, item_name] FROM raw_purchase_orders
    UNION ALL SELECT 'feed_row', [feed_row_id::VARCHAR] FROM po_line_feed
    UNION ALL SELECT 'corrected_cell', [raw_row_id::VARCHAR, column_name] FROM po_corrections
), numbered AS (
    SELECT key_name,
        if(list_count(parts) = len(parts), row_number() OVER (PARTITION BY key_name, parts), NULL) AS occurrence
    FROM keys
)
SELECT key_name, count(*) AS row_count, row_count - count(occurrence) AS null_key_rows,
    count(*) FILTER (occurrence = 2) AS repeated_keys, count(*) FILTER (occurrence > 1) AS surplus_rows,
    null_key_rows + repeated_keys = 0 AS is_valid
FROM numbered
GROUP BY key_name
