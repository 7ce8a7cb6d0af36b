-- Purchase dates and entry lags per department.
SELECT department_name, count(*) AS line_count, line_count - count(purchase_date) AS missing_count,
    count(*) FILTER (purchase_date NOT BETWEEN DATE '2000-01-01' AND DATE '2016-06-30') AS uncovered_count,
    count(*) FILTER (purchase_date_out_of_range) AS out_of_range_count,
    quantile_cont(creation_date - purchase_date, 0.5) FILTER (NOT purchase_date_out_of_range) AS median_lag_days,
    quantile_cont(creation_date - purchase_date, 0.9) FILTER (NOT purchase_date_out_of_range) AS p90_lag_days
FROM staging_purchase_orders
JOIN transform_purchase_orders_enriched USING (raw_row_id)
GROUP BY department_name
