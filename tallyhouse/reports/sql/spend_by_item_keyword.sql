-- Spend per keyword and department.
SELECT keyword, department_name, count(*) AS line_count, sum(total_price) AS total_spend
FROM (SELECT *, unnest(['pump', 'gloves', 'help desk', 'café']) AS keyword FROM star_lines)
WHERE contains(lower(item_name), keyword) OR contains(lower(item_description), keyword)
GROUP BY ALL
