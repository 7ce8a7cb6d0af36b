-- The distance between each column's distributions in the two exports.
WITH counts AS (
    SELECT column_name, value, count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
    FROM export_vintages UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_new, raw_row_id))))
    GROUP BY ALL
), shares AS (
    SELECT *,
        old_count / nullif(sum(old_count) OVER (PARTITION BY column_name), 0) AS old_share,
        new_count / nullif(sum(new_count) OVER (PARTITION BY column_name), 0) AS new_share
    FROM counts
)
SELECT column_name,
    ifnull(100 * max(old_share) FILTER (value IS NULL), 0) AS old_null_pct,
    ifnull(100 * max(new_share) FILTER (value IS NULL), 0) AS new_null_pct,
    count(value) FILTER (old_count = 0) AS new_values,
    count(value) FILTER (new_count = 0) AS lost_values,
    sum(abs(old_share - new_share)) / 2 AS drift
FROM shares
GROUP BY ALL
