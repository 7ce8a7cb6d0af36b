-- The status of every export file.
WITH shapes AS (
    SELECT file_id,
        bool_or(record_number = 0 AND fields = (SELECT headings FROM export_header)) AS has_header,
        bool_and(is_closed) AS is_closed,
        count(*) - 1 AS records,
        count(*) FILTER (len(fields) <> 32) AS misfits
    FROM csv_records
    JOIN csv_fields USING (file_id, record_number)
    GROUP BY file_id
)
SELECT file_id,
    CASE
        WHEN has_header IS NOT TRUE THEN 'bad_header'
        WHEN NOT is_closed THEN 'open_quote'
        WHEN misfits > 0 THEN 'bad_width'
        ELSE 'ok'
    END AS status,
    if(status IN ('ok', 'bad_width'), records, NULL) AS record_count,
    if(status IN ('ok', 'bad_width'), misfits, NULL) AS bad_width_count
FROM po_export_files
LEFT JOIN shapes USING (file_id)
