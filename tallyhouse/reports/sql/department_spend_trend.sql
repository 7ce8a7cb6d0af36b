-- Every department's spend in each month of the reporting period.
WITH grid AS (
    SELECT department_name,
        unnest(generate_series(DATE '2012-07-01', DATE '2015-06-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM dim_department
), months AS (
    SELECT department_name, month_start, count(raw_row_id) AS line_count, ifnull(sum(total_price), 0) AS month_spend
    FROM grid
    LEFT JOIN (SELECT *, date_trunc('month', creation_date_key)::DATE AS month_start FROM star_lines)
        USING (department_name, month_start)
    GROUP BY ALL
)
SELECT *,
    sum(month_spend) OVER (PARTITION BY department_name, year(month_start + INTERVAL 6 MONTH) ORDER BY month_start)
        AS fiscal_ytd_spend,
    lag(month_spend) OVER (PARTITION BY department_name, month(month_start) ORDER BY month_start) AS prior_year_spend,
    (month_spend - prior_year_spend) / nullif(abs(prior_year_spend), 0) AS yoy_change
FROM months
