-- The fact's non-null keys that no dimension row has.
WITH used AS (
    UNPIVOT (SELECT raw_row_id, COLUMNS('_key$|_code$')::VARCHAR FROM fact_purchase_orders)
    ON COLUMNS(* EXCLUDE (raw_row_id)) INTO NAME key_column VALUE key_value
), known (key_column, key_value) AS (
    SELECT 'supplier_code', supplier_code FROM dim_supplier
    UNION ALL SELECT 'department_key', department_key::VARCHAR FROM dim_department
    UNION ALL SELECT 'unspsc_code', unspsc_code FROM dim_unspsc
    UNION ALL SELECT unnest(['creation_date_key', 'purchase_date_key']), date_key::VARCHAR FROM dim_date
)
SELECT * FROM used ANTI JOIN known USING (key_column, key_value)
