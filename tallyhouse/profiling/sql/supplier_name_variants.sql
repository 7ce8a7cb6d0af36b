-- The spellings of each supplier code that has several.
SELECT supplier_code, supplier_name, count(*) AS row_count,
    count(*) OVER (PARTITION BY supplier_code) AS variant_count,
    count(DISTINCT supplier_code) OVER () AS codes_examined
FROM raw_purchase_orders
WHERE supplier_code || supplier_name IS NOT NULL
GROUP BY supplier_code, supplier_name
QUALIFY variant_count > 1
