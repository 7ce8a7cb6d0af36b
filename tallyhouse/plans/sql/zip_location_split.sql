-- The postcode and location columns of every raw row.
WITH pieces AS (
    SELECT raw_row_id,
        trim(supplier_zip_code, ' ') AS postcode,
        string_split(location, chr(10)) AS lines,
        [
            try_cast(regexp_extract(fragment, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DECIMAL(20, 6))
            FOR fragment IN string_split(translate(string_split(location, chr(10))[2], '()', ''), ',')
        ] AS point
    FROM raw_purchase_orders
)
SELECT raw_row_id,
    postcode AS supplier_zip_code_raw,
    nullif(regexp_extract(postcode, '^[0-9]{5}'), '') AS supplier_zip5,
    regexp_full_match(postcode, '[0-9]{5}(-[0-9]{4})?') IS FALSE AS is_foreign_zip,
    nullif(trim(lines[1], ' '), '') AS location_zip,
    point[1] AS location_lat,
    point[2] AS location_lon
FROM pieces
