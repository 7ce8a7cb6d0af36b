-- The failures of each hard rule per department.
SELECT trim(department_name, ' ') AS department_name, column_name AS failed_column,
    count(*) FILTER (failed) AS failed_rows, count(*) AS department_rows,
    failed_rows / department_rows AS failure_rate,
    min(raw_row_id) FILTER (failed) AS example_row_id,
    first(text ORDER BY NOT failed, raw_row_id) AS example_value
FROM checked_cells
JOIN raw_purchase_orders USING (raw_row_id)
GROUP BY 1, 2
HAVING failed_rows > 0
