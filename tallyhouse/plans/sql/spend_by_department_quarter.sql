-- Spend per department and calendar quarter.
SELECT department_name, year, quarter, quarter_label, sum(total_price) AS total_spend, count(*) AS line_count
FROM star_lines
WHERE date_key IS NOT NULL
GROUP BY ALL
