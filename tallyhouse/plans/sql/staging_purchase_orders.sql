-- The accepted lines, put together from the single cleaning steps.
WITH accepted AS (
    SELECT raw_row_id, list(day ORDER BY rule_number) AS days FROM checked_cells GROUP BY ALL HAVING NOT bool_or(failed)
), trimmed AS (
    SELECT raw_row_id, trim(COLUMNS(* EXCLUDE (raw_row_id)), ' ') FROM raw_purchase_orders
)
SELECT raw_row_id, days[1] AS creation_date, days[2] AS purchase_date,
    COLUMNS('^fiscal_year$|_number$|acquisition_|^department_name$|^supplier_code$'),
    repaired.supplier_name, supplier_qualifications, supplier_zip_code_raw, supplier_zip5, is_foreign_zip,
    calcard = 'YES' AS calcard,
    items.* EXCLUDE (raw_row_id, was_changed),
    amounts.* EXCLUDE (raw_row_id, failed_count),
    classification_codes AS classification_codes_raw, normalized_unspsc, repaired.commodity_title,
    COLUMNS('^(class|family|segment)(_title)?$'), COLUMNS('^location_')
FROM accepted
JOIN trimmed USING (raw_row_id)
JOIN repaired_texts AS repaired USING (raw_row_id)
JOIN item_text_clean AS items USING (raw_row_id)
JOIN amount_parse AS amounts USING (raw_row_id)
JOIN zip_location_split USING (raw_row_id)
