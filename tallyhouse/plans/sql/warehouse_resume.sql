-- The derived tables of a build that was stopped before the fact.
SELECT *, if(table_name IN ('fact_purchase_orders', 'bridge_po_classification'), 2, 1) AS built_in_attempt
FROM table_inventory
WHERE table_name <> 'raw_purchase_orders'
