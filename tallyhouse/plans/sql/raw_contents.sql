-- The text columns of every raw row as one comparable value.
SELECT raw_row_id, to_json(list_value(*COLUMNS(* EXCLUDE (raw_row_id))))::VARCHAR AS content
FROM raw_purchase_orders
