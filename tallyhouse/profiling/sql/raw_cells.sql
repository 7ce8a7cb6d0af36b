-- Every text cell of the raw table, nulls included.
SELECT *
FROM raw_purchase_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (raw_row_id))))
