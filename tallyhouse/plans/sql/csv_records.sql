-- The records of every export. Physical lines are glued together until their quotes pair up.
WITH lines AS (
    SELECT file_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_number, len(pieces) AS piece_count
    FROM (SELECT file_id, string_split(csv_text, chr(10)) AS pieces FROM po_export_files)
), marked AS (
    SELECT *,
        sum(len(string_split(line, '"')) - 1) OVER (PARTITION BY file_id ORDER BY line_number) % 2 = 0 AS closes
    FROM lines
    WHERE line <> '' OR line_number < piece_count
), numbered AS (
    SELECT *,
        count(*) FILTER (closes) OVER (PARTITION BY file_id ORDER BY line_number) - closes::INTEGER AS record_number
    FROM marked
)
SELECT file_id, record_number, count(*) AS lines, bool_or(closes) AS is_closed,
    string_agg(
        if(closes AND line_number < piece_count, regexp_replace(line, '\r$', ''), line), chr(10) ORDER BY line_number
    ) AS record
FROM numbered
GROUP BY ALL
