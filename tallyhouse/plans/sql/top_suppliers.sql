-- Spend, lines and orders per known supplier.
SELECT supplier_code, supplier_name, sum(total_price) AS total_spend, count(*) AS line_count,
    count(DISTINCT purchase_order_number) AS po_count
FROM star_lines
JOIN dim_supplier USING (supplier_code)
GROUP BY ALL
