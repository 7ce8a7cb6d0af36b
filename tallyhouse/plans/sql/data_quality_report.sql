-- The violations of each hard and soft check.
WITH sizes AS (
    SELECT map_from_entries(list((table_name, row_count))) AS size FROM table_inventory
), distinct_keys (keys) AS (
    SELECT count(DISTINCT raw_row_id) FROM raw_purchase_orders
    UNION ALL SELECT count(DISTINCT raw_row_id) FROM staging_purchase_orders
    UNION ALL SELECT count(DISTINCT raw_row_id) FROM staging_rejected_rows
    UNION ALL SELECT count(DISTINCT supplier_code) FROM transform_supplier_canonical
    UNION ALL SELECT count(DISTINCT unspsc_code) FROM transform_unspsc_codes
    UNION ALL SELECT count(DISTINCT raw_row_id) FROM transform_purchase_orders_enriched
    UNION ALL SELECT count(DISTINCT (raw_row_id, unspsc_code)) FROM transform_po_classification
    UNION ALL SELECT count(DISTINCT date_key) FROM dim_date
    UNION ALL SELECT count(DISTINCT department_key) FROM dim_department
    UNION ALL SELECT count(DISTINCT supplier_code) FROM dim_supplier
    UNION ALL SELECT count(DISTINCT unspsc_code) FROM dim_unspsc
    UNION ALL SELECT count(DISTINCT raw_row_id) FROM fact_purchase_orders
    UNION ALL SELECT count(DISTINCT (raw_row_id, unspsc_code)) FROM bridge_po_classification
), hard (check_name, violations) AS (
    SELECT 'reconciliation',
        abs(size['raw_purchase_orders'] - size['staging_purchase_orders'] - size['staging_rejected_rows'])
    FROM sizes
    UNION ALL
    SELECT 'fact_grain', count(*) FROM staging_purchase_orders ANTI JOIN fact_purchase_orders USING (raw_row_id)
    UNION ALL
    SELECT 'primary_keys', sum(row_count) - (SELECT sum(keys) FROM distinct_keys) FROM table_inventory
    UNION ALL
    SELECT 'required_columns', count(*)
    FROM fact_purchase_orders
    WHERE raw_row_id NOT IN (
        SELECT raw_row_id
        FROM fact_purchase_orders
        WHERE COLUMNS('^(department|creation|is|dup)_|_(flag|mismatch|range)$') IS NOT NULL
    )
    UNION ALL
    SELECT 'fact_references', count(*) FROM foreign_key_orphans
    UNION ALL
    SELECT 'bridge_references', count(*)
    FROM bridge_po_classification
    WHERE raw_row_id NOT IN (SELECT raw_row_id FROM fact_purchase_orders)
        OR unspsc_code NOT IN (SELECT unspsc_code FROM dim_unspsc)
    UNION ALL
    SELECT 'family_titles', count(family_code)
    FROM (SELECT family_code FROM dim_unspsc GROUP BY family_code HAVING min(family_title) < max(family_title))
    UNION ALL
    SELECT 'creation_date_range', count(*)
    FROM staging_purchase_orders
    WHERE creation_date NOT BETWEEN DATE '2012-07-01' AND DATE '2015-06-30'
), soft (check_name, violations) AS (
    SELECT * FROM (
        UNPIVOT (
            SELECT count(nullif(COLUMNS(* EXCLUDE (raw_row_id, dup_occurrence)), false))
            FROM transform_purchase_orders_enriched
        ) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'repaired_rows', count(DISTINCT raw_row_id)
    FROM mojibake_repair SEMI JOIN staging_purchase_orders USING (raw_row_id)
    WHERE passes > 0
    UNION ALL
    SELECT 'dropped_column', count(remove_amerisource) FROM raw_purchase_orders
)
SELECT check_name, severity, violations::BIGINT AS violations, violations = 0 AS passed
FROM (SELECT *, 'hard' AS severity FROM hard UNION ALL SELECT *, 'soft' FROM soft)
