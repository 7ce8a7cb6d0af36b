-- Weeks in which a department's orders below 5,000 with one supplier add up to that much.
WITH orders AS (
    SELECT department_name, supplier_code, min(creation_date_key) AS ordered, sum(total_price) AS value
    FROM star_lines
    WHERE supplier_code || purchase_order_number IS NOT NULL
    GROUP BY department_name, supplier_code, purchase_order_number
    HAVING value > 0 AND value < 5000
)
SELECT department_name, supplier_code, min(ordered) AS first_day, last_day, count(*) AS order_count,
    sum(value) AS total_spend
FROM (SELECT DISTINCT department_name, supplier_code, ordered AS last_day FROM orders)
JOIN orders USING (department_name, supplier_code)
WHERE last_day - ordered BETWEEN 0 AND 6
GROUP BY ALL
HAVING total_spend >= 5000
