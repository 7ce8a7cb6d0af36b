-- The records of the sound exports as numbered raw rows.
SELECT row_number() OVER (ORDER BY file_id, record_number) AS raw_row_id, file_id,
    fields[1] AS creation_date, fields[2] AS purchase_date, fields[3] AS fiscal_year, fields[4] AS lpa_number,
    fields[5] AS purchase_order_number, fields[6] AS requisition_number, fields[7] AS acquisition_type,
    fields[8] AS sub_acquisition_type, fields[9] AS acquisition_method, fields[10] AS sub_acquisition_method,
    fields[11] AS department_name, fields[12] AS supplier_code, fields[13] AS supplier_name,
    fields[14] AS supplier_qualifications, fields[15] AS supplier_zip_code, fields[16] AS calcard,
    fields[17] AS item_name, fields[18] AS item_description, fields[19] AS quantity, fields[20] AS unit_price,
    fields[21] AS total_price, fields[22] AS classification_codes, fields[23] AS normalized_unspsc,
    fields[24] AS commodity_title, fields[25] AS class, fields[26] AS class_title, fields[27] AS family,
    fields[28] AS family_title, fields[29] AS segment, fields[30] AS segment_title, fields[31] AS location,
    fields[32] AS remove_amerisource
FROM csv_fields
JOIN csv_file_validation USING (file_id)
WHERE status = 'ok' AND record_number > 0
