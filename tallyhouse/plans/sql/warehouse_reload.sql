-- What readers find after a full build, after staging the re-export, and after finishing that build.
WITH reloaded AS (
    WITH raw_purchase_orders AS (SELECT * FROM po_reexport)
    SELECT * FROM $table_inventory
), runs AS (
    SELECT 1 AS run_number, table_name, row_count FROM table_inventory
    UNION ALL SELECT 2, table_name, if(regexp_matches(table_name, '^(raw|staging)_'), row_count, 0) FROM reloaded
    UNION ALL SELECT 3, table_name, row_count FROM reloaded
)
SELECT * FROM runs WHERE table_name <> 'dim_date'
