-- The names that occur with several codes.
SELECT supplier_name, count(DISTINCT supplier_code) AS code_count, min(supplier_code) AS first_code,
    count(*) AS line_count, sum(total_price) AS total_spend
FROM staging_purchase_orders
WHERE supplier_code || supplier_name IS NOT NULL
GROUP BY ALL
HAVING code_count > 1
