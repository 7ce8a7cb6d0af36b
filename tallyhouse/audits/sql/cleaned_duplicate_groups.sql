-- Equal staged lines that come from different raw texts.
WITH sets AS (
    SELECT * EXCLUDE (raw_row_id, content),
        min(raw_row_id) AS first_row_id, max(raw_row_id) AS last_row_id,
        count(*) AS line_count, count(DISTINCT content) AS raw_forms
    FROM staging_purchase_orders
    JOIN raw_contents USING (raw_row_id)
    GROUP BY ALL
)
SELECT first_row_id, last_row_id, line_count, raw_forms, total_price FROM sets WHERE raw_forms > 1
