-- The export's departments followed by those that only the feed has.
WITH fed AS (
    SELECT department_name, count(*) AS lines FROM accepted_messages WHERE department_name IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY known.department_key NULLS LAST, department_name)::INTEGER AS department_key,
    department_name, known.department_key IS NULL AS is_new, ifnull(lines, 0) AS feed_lines
FROM dim_department AS known
FULL JOIN fed USING (department_name)
