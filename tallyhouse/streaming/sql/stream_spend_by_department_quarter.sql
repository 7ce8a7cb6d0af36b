-- Spend per department and quarter over the current version of every order.
SELECT department_name, quarter_label, sum(total_price) AS total_spend, count(*) AS line_count
FROM order_upsert
JOIN dim_date ON date_key = creation_date
WHERE department_name IS NOT NULL
GROUP BY ALL
