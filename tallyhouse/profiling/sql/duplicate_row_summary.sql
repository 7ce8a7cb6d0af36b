-- The extent of exact duplicates among the raw rows.
SELECT count(*) AS row_count,
    count(DISTINCT content) FILTER (copies > 1) AS duplicate_groups,
    count(*) FILTER (copies > 1) AS duplicate_rows,
    duplicate_rows - duplicate_groups AS surplus_rows,
    100 * duplicate_rows / greatest(row_count, 1) AS duplicate_pct
FROM (SELECT content, count(*) OVER (PARTITION BY content) AS copies FROM raw_contents)
