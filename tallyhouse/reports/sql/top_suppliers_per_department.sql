-- The ten largest known suppliers per department and fiscal year.
WITH totals AS (
    SELECT department_name, fiscal_year, supplier_code, sum(total_price) AS total_spend,
        sum(sum(total_price)) OVER (PARTITION BY department_name, fiscal_year) AS budget
    FROM star_lines
    WHERE fiscal_year IS NOT NULL AND total_price IS NOT NULL
    GROUP BY department_name, fiscal_year, supplier_code
)
SELECT department_name, fiscal_year,
    row_number() OVER (PARTITION BY department_name, fiscal_year ORDER BY total_spend DESC, supplier_code)::INTEGER
        AS spend_rank,
    supplier_code, supplier_name, total_spend, total_spend / nullif(budget, 0) AS spend_share
FROM totals
JOIN dim_supplier USING (supplier_code)
QUALIFY spend_rank <= 10
