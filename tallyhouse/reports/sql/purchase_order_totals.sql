-- One row per order.
SELECT department_name, purchase_order_number, count(*) AS line_count,
    count(*) FILTER (dup_occurrence > 1) AS repeat_lines, count(DISTINCT supplier_code) AS supplier_count,
    min(creation_date_key) AS first_date, max(creation_date_key) AS last_date, sum(total_price) AS total_spend,
    list(item_name ORDER BY total_price DESC NULLS LAST, raw_row_id)[1] AS main_item
FROM star_lines
WHERE purchase_order_number IS NOT NULL
GROUP BY ALL
