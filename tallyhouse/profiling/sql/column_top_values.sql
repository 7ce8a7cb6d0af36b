-- The ten commonest values per column.
WITH ranked AS (
    SELECT column_name,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INTEGER AS value_rank,
        value, count(*) AS value_count
    FROM raw_cells
    WHERE value IS NOT NULL
    GROUP BY column_name, value
)
SELECT *,
    regexp_replace(value.replace(chr(10), '\n').replace(chr(13), '\r').replace('|', '\|'), '^(.{59})..+', '\1…')
        AS display_value
FROM ranked
WHERE value_rank <= 10
