-- The profile of the leniently read exports.
WITH records AS (
    SELECT [
        if(value IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
            '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, value)
        FOR value IN fields
    ] AS fields
    FROM csv_fields
    JOIN csv_records USING (file_id, record_number)
    JOIN csv_file_validation USING (file_id)
    WHERE status IN ('ok', 'bad_width') AND record_number > 0 AND record <> '' AND len(fields) <= 32
), raw_purchase_orders AS (
    SELECT row_number() OVER () AS raw_row_id,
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
    FROM records
), headed AS (
    SELECT unnest(headings) AS heading, generate_subscripts(headings, 1)::INTEGER AS column_position,
        translate(lower(heading), ' -', '__') AS column_name
    FROM export_header
), profile AS (
    SELECT * FROM $column_profile
), top AS (
    SELECT * FROM $column_top_values WHERE value_rank = 1
), odd AS (
    SELECT column_name FROM $column_anomalies WHERE greatest(*COLUMNS('_count$')) > 0
    UNION SELECT column_name FROM $date_format_mix WHERE is_mixed
)
SELECT heading AS column_name, column_position, profile.* EXCLUDE (column_name),
    top.value AS top_value, top.value_count AS top_count, odd.column_name IS NOT NULL AS has_anomaly
FROM headed
JOIN profile USING (column_name)
LEFT JOIN top USING (column_name)
LEFT JOIN odd USING (column_name)
