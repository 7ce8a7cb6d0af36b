-- The lines above the outlier threshold.
SELECT raw_row_id, department_name, supplier_code, item_name, total_price,
    rank() OVER (ORDER BY total_price DESC) AS price_rank,
    (SELECT threshold::DOUBLE FROM outlier_threshold) AS threshold
FROM staging_purchase_orders
WHERE total_price > (SELECT threshold FROM outlier_threshold)
