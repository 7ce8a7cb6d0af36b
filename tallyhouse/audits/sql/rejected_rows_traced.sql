-- The rejected rows with their raw text.
SELECT * FROM staging_rejected_rows JOIN raw_purchase_orders USING (raw_row_id)
