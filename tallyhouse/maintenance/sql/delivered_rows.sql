-- The corrected export, the re-export and the feed as one raw table, numbered by origin and then by their own ids.
WITH winners AS (
    SELECT *
    FROM po_corrections
    QUALIFY row_number() OVER (PARTITION BY raw_row_id, column_name ORDER BY corrected_at DESC, correction_id DESC) = 1
), corrected AS (
    SELECT raw_row_id, map_from_entries(list((column_name, if(correction_id IS NULL, value, new_value)))) AS cells
    FROM raw_cells
    LEFT JOIN winners USING (raw_row_id, column_name)
    GROUP BY raw_row_id
), edited AS (
    SELECT raw_row_id, cells[alias(COLUMNS(raw.* EXCLUDE (raw_row_id)))]
    FROM raw_purchase_orders AS raw
    JOIN corrected USING (raw_row_id)
)
SELECT row_number() OVER (ORDER BY list_position(['export', 'reexport', 'feed'], origin), row_id) AS raw_row_id, *
FROM (
    SELECT 'export' AS origin, * RENAME (raw_row_id AS row_id) FROM edited
    UNION ALL BY NAME SELECT 'reexport' AS origin, * RENAME (raw_row_id AS row_id) FROM po_reexport
    UNION ALL BY NAME SELECT 'feed' AS origin, * EXCLUDE (received_at) RENAME (feed_row_id AS row_id) FROM feed_messages
)
