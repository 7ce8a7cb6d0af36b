-- Nulls, distinct values and range per column.
SELECT column_name, count(value) AS non_null, count(*) - non_null AS null_count,
    100 * null_count / count(*) AS null_pct,
    count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value
FROM raw_cells
GROUP BY column_name
