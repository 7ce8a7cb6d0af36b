-- The shapes of the values in each date column.
WITH classed AS (
    SELECT column_name,
        regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '\n$', '') AS shape,
        CASE
            WHEN shape SIMILAR TO '99?/99?/9999' THEN 'M/D/YYYY'
            WHEN shape SIMILAR TO '99?/99?/9999 99?:99' THEN 'M/D/YYYY H:MM'
            WHEN shape = '9999-99-99' THEN 'YYYY-MM-DD'
            WHEN shape IS NOT NULL THEN 'unrecognized'
        END AS found,
        unnest(['M/D/YYYY', 'M/D/YYYY H:MM', 'YYYY-MM-DD', 'unrecognized']) AS date_format
    FROM raw_cells
    WHERE column_name LIKE '%date'
), counted AS (
    SELECT column_name, date_format, count(*) FILTER (found = date_format) AS value_count FROM classed GROUP BY ALL
)
SELECT *,
    sum(sign(value_count) * if(date_format = 'unrecognized', 2, 1)) OVER (PARTITION BY column_name) > 1 AS is_mixed
FROM counted
