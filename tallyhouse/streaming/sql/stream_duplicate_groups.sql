-- The sets of equal raw rows.
SELECT min(raw_row_id) AS first_row_id, max(raw_row_id) AS last_row_id, count(*) AS copy_count, purchase_order_number
FROM raw_purchase_orders
JOIN raw_contents USING (raw_row_id)
GROUP BY content, purchase_order_number
HAVING copy_count > 1
