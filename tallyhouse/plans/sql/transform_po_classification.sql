-- Each accepted line with each distinct code on its list.
SELECT raw_row_id,
    unnest(list_distinct(regexp_extract_all(classification_codes_raw, '[^ \n]([^\n]*[^ \n])?'))) AS unspsc_code
FROM staging_purchase_orders
