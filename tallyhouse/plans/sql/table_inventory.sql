-- The rows and the spend of every warehouse table.
SELECT 'raw_purchase_orders' AS table_name, count(*) AS row_count, NULL::DECIMAL(38, 6) AS total_spend
FROM raw_purchase_orders
UNION ALL SELECT 'staging_purchase_orders', count(*), sum(total_price) FROM staging_purchase_orders
UNION ALL SELECT 'staging_rejected_rows', count(*), NULL FROM staging_rejected_rows
UNION ALL SELECT 'transform_supplier_canonical', count(*), NULL FROM transform_supplier_canonical
UNION ALL SELECT 'transform_unspsc_codes', count(*), NULL FROM transform_unspsc_codes
UNION ALL SELECT 'transform_purchase_orders_enriched', count(*), NULL FROM transform_purchase_orders_enriched
UNION ALL SELECT 'transform_po_classification', count(*), NULL FROM transform_po_classification
UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_department', count(*), NULL FROM dim_department
UNION ALL SELECT 'dim_supplier', count(*), NULL FROM dim_supplier
UNION ALL SELECT 'dim_unspsc', count(*), NULL FROM dim_unspsc
UNION ALL SELECT 'fact_purchase_orders', count(*), sum(total_price) FROM fact_purchase_orders
UNION ALL SELECT 'bridge_po_classification', count(*), NULL FROM bridge_po_classification
