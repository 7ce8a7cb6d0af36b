-- The accepted lines that have a department, with keys and flags.
SELECT raw_row_id, supplier_code, department_key, normalized_unspsc AS unspsc_code,
    creation_date AS creation_date_key,
    if(purchase_date IN (SELECT date_key FROM dim_date), purchase_date, NULL) AS purchase_date_key,
    purchase_order_number, requisition_number, lpa_number, COLUMNS('acquisition_|^calcard$|^item_'),
    supplier_qualifications, quantity, unit_price, total_price, flags.* EXCLUDE (raw_row_id)
FROM staging_purchase_orders
JOIN dim_department USING (department_name)
JOIN transform_purchase_orders_enriched AS flags USING (raw_row_id)
