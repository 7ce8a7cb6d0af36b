-- The quality flags of each accepted line.
SELECT raw_row_id,
    (sign(total_price) = -1) IS TRUE AS is_credit,
    (sign(total_price) = 0) IS TRUE AS is_zero_price,
    (total_price > (SELECT threshold FROM outlier_threshold)) IS TRUE AS is_price_outlier,
    (abs(quantity * unit_price - total_price) > 0.01 + 0.005 * abs(total_price)) IS TRUE AS price_consistency_flag,
    count(*) OVER (PARTITION BY content) > 1 AS is_exact_duplicate,
    count(*) OVER (PARTITION BY content ORDER BY raw_row_id)::INTEGER AS dup_occurrence,
    (fiscal_year <> year_created) IS TRUE AS fiscal_year_mismatch,
    (purchase_date BETWEEN DATE '2000-01-01' AND creation_date + INTERVAL 12 MONTH) IS FALSE
        AS purchase_date_out_of_range
FROM dated_lines
JOIN raw_contents USING (raw_row_id)
