-- The supplier dimension rebuilt from export and feed together, against the one from the export alone.
WITH together AS (
    SELECT * REPLACE (row_number() OVER () AS raw_row_id)
    FROM (SELECT * FROM raw_purchase_orders UNION ALL SELECT * FROM feed_as_raw)
), rebuilt AS (
    WITH raw_purchase_orders AS MATERIALIZED (SELECT * FROM together)
    SELECT * FROM $dim_supplier
)
SELECT rebuilt.*,
    CASE
        WHEN earlier.supplier_code IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM rebuilt THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM rebuilt
LEFT JOIN dim_supplier AS earlier ON earlier.supplier_code = rebuilt.supplier_code
