-- Spend per department and fiscal year under each flag.
SELECT department_name, fiscal_year,
    sum(price) AS net_spend,
    sum(if(is_credit, price, 0)) AS credit_spend,
    sum(if(dup_occurrence > 1, price, 0)) AS repeat_spend,
    sum(if(is_price_outlier, price, 0)) AS outlier_spend,
    sum(if(price_consistency_flag, price, 0)) AS inconsistent_spend,
    sum(if(is_flagged, 0, price)) AS unflagged_spend,
    count(*) AS line_count,
    count(*) FILTER (NOT is_flagged) AS unflagged_lines
FROM (
    SELECT *, ifnull(total_price, 0) AS price,
        is_credit OR dup_occurrence > 1 OR is_price_outlier OR price_consistency_flag AS is_flagged
    FROM star_lines
)
WHERE fiscal_year IS NOT NULL
GROUP BY ALL
