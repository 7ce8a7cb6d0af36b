-- Spend per listed code. Shares are divided and rounded as whole millionths.
WITH listed AS (
    SELECT bridge.unspsc_code, fact.unspsc_code AS main_code, total_price,
        count(*) OVER (PARTITION BY raw_row_id) AS codes,
        (abs(total_price) * 1000000)::HUGEINT AS millionths
    FROM bridge_po_classification AS bridge
    JOIN fact_purchase_orders AS fact USING (raw_row_id)
)
SELECT unspsc_code, commodity_title, count(*) AS line_count,
    count(*) FILTER (main_code = unspsc_code) AS main_code_lines,
    sum(total_price) AS touched_spend,
    sum((sign(total_price) * ((2 * millionths + codes) // (2 * codes)))::DECIMAL(26, 0) * 0.000001) AS allocated_spend
FROM listed
LEFT JOIN dim_unspsc USING (unspsc_code)
GROUP BY ALL
