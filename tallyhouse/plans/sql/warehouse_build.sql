-- The tables of a warehouse built from the CSV exports.
WITH raw_purchase_orders AS (SELECT * EXCLUDE (file_id) FROM csv_raw_load)
SELECT * FROM $table_inventory
