-- The departments in code point order.
SELECT DISTINCT dense_rank() OVER (ORDER BY department_name)::INTEGER AS department_key, department_name
FROM staging_purchase_orders
WHERE department_name IS NOT NULL
