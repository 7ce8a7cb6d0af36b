-- The fact of a warehouse built afresh from the surviving rows alone.
WITH raw_purchase_orders AS MATERIALIZED (
    SELECT * EXCLUDE (origin, row_id, changed_at) FROM delivered_rows SEMI JOIN surviving_rows USING (raw_row_id)
), codes AS (
    SELECT raw_row_id, count(*) AS listed FROM $bridge_po_classification GROUP BY ALL
)
SELECT origin, row_id, department_name, purchase_order_number, supplier_code, supplier_name, unspsc_code, segment_title,
    creation_date_key, total_price, is_price_outlier, is_exact_duplicate, dup_occurrence, ifnull(listed, 0) AS code_count
FROM $star_lines
JOIN (SELECT raw_row_id, origin, row_id FROM delivered_rows) USING (raw_row_id)
LEFT JOIN (SELECT * FROM $dim_supplier) USING (supplier_code)
LEFT JOIN (SELECT * FROM $dim_unspsc) USING (unspsc_code)
LEFT JOIN codes USING (raw_row_id)
