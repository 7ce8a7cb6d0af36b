-- Every calendar day with the lines created on it.
SELECT dim_date.*, sum(total_price) AS total_spend, count(raw_row_id) AS line_count,
    count(DISTINCT department_key) AS department_count
FROM dim_date
LEFT JOIN fact_purchase_orders ON creation_date_key = date_key
GROUP BY ALL
