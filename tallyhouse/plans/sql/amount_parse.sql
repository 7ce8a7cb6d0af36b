-- The three amounts of every raw row.
SELECT raw_row_id,
    max(amount) FILTER (column_name = 'quantity') AS quantity,
    max(amount) FILTER (column_name = 'unit_price') AS unit_price,
    max(amount) FILTER (column_name = 'total_price') AS total_price,
    count(*) FILTER (failed AND rule_number > 3)::INTEGER AS failed_count
FROM checked_cells
GROUP BY ALL
