-- The ids of the accepted delivered rows that neither the re-exported year nor a later order version replaces.
WITH raw_purchase_orders AS (
    SELECT * EXCLUDE (origin, row_id, changed_at) FROM delivered_rows
), lines AS MATERIALIZED (
    SELECT staged.*, origin, changed_at FROM $dated_lines AS staged JOIN delivered_rows USING (raw_row_id)
), current AS (
    SELECT *
    FROM lines
    WHERE origin = 'feed' AND department_name || purchase_order_number IS NOT NULL
    QUALIFY changed_at = max(changed_at) OVER (PARTITION BY department_name, purchase_order_number)
)
SELECT raw_row_id FROM current
UNION ALL
SELECT raw_row_id
FROM lines
ANTI JOIN current USING (department_name, purchase_order_number)
WHERE origin = if(year_created = '2014-2015', 'reexport', 'export')
