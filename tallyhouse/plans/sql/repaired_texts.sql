-- The four repairable texts of every raw row, repaired where needed.
WITH repairs AS (
    SELECT raw_row_id, map_from_entries(list((column_name, repaired))) AS better FROM mojibake_repair GROUP BY ALL
)
SELECT raw_row_id,
    ifnull(better['supplier_name'], trim(supplier_name, ' ')) AS supplier_name,
    ifnull(better['commodity_title'], trim(commodity_title, ' ')) AS commodity_title,
    ifnull(better['item_name'], item_name) AS item_name,
    ifnull(better['item_description'], item_description) AS item_description
FROM raw_purchase_orders
LEFT JOIN repairs USING (raw_row_id)
