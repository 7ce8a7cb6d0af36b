-- Each fact line with each distinct code on its list.
SELECT * FROM transform_po_classification SEMI JOIN fact_purchase_orders USING (raw_row_id)
