-- The alerts that the feed's accepted messages raise against the export's warehouse.
WITH raised AS (
    SELECT feed_row_id,
        unnest([
            if(total_price > (SELECT threshold FROM outlier_threshold), 'price_outlier', NULL),
            if(abs(quantity * unit_price - total_price) > 0.01 + 0.005 * abs(total_price), 'price_inconsistent', NULL),
            if(supplier_code NOT IN (SELECT supplier_code FROM dim_supplier), 'unknown_supplier', NULL),
            if(department_name NOT IN (SELECT department_name FROM dim_department), 'unknown_department', NULL),
            if(normalized_unspsc NOT IN (SELECT unspsc_code FROM dim_unspsc), 'unknown_code', NULL)
        ]) AS alert,
        total_price
    FROM accepted_messages
)
SELECT * FROM raised WHERE alert IS NOT NULL
