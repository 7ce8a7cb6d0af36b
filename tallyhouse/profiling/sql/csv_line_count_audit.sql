-- Physical lines against records for each sound export.
WITH cells AS (
    SELECT file_id, record_number, unnest(fields) AS value, generate_subscripts(fields, 1) AS place,
        unnest((SELECT headings FROM export_header)) AS heading
    FROM csv_fields
), breaks AS (
    SELECT file_id, count(DISTINCT record_number) AS records, list_sort(list(DISTINCT (place, heading))) AS columns
    FROM cells
    WHERE regexp_matches(value, '[\r\n]')
    GROUP BY ALL
)
SELECT file_id,
    len(string_split(csv_text, chr(10))) - ends_with(csv_text, chr(10))::INTEGER AS physical_lines,
    record_count,
    physical_lines - record_count - 1 AS extra_lines,
    ifnull(records, 0) AS multiline_records,
    ifnull(array_to_string([entry[2] FOR entry IN breaks.columns], ', '), '') AS multiline_columns
FROM po_export_files
JOIN csv_file_validation USING (file_id)
LEFT JOIN breaks USING (file_id)
WHERE status = 'ok'
