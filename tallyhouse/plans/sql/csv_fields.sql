-- The values of every record. Comma-separated pieces are glued together until their quotes pair up.
WITH pieces AS (
    SELECT file_id, record_number, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_number
    FROM (SELECT *, string_split(record, ',') AS parts FROM csv_records)
), marked AS (
    SELECT *, sum(len(string_split(piece, '"')) - 1) OVER so_far % 2 = 0 AS closes
    FROM pieces
    WINDOW so_far AS (PARTITION BY file_id, record_number ORDER BY piece_number)
), numbered AS (
    SELECT *, count(*) FILTER (closes) OVER so_far - closes::INTEGER AS field_number
    FROM marked
    WINDOW so_far AS (PARTITION BY file_id, record_number ORDER BY piece_number)
), glued AS (
    SELECT file_id, record_number, field_number, string_agg(piece, ',' ORDER BY piece_number) AS field
    FROM numbered
    GROUP BY ALL
)
SELECT file_id, record_number,
    list(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), nullif(field, '')) ORDER BY field_number) AS fields
FROM glued
GROUP BY ALL
