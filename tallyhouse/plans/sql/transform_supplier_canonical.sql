-- The commonest name of each supplier code.
SELECT supplier_code, supplier_name
FROM staging_purchase_orders
WHERE supplier_code || supplier_name IS NOT NULL
GROUP BY supplier_code, supplier_name
QUALIFY row_number() OVER (PARTITION BY supplier_code ORDER BY count(*) DESC, supplier_name) = 1
