-- The prices as they read once any padding is removed.
WITH stripped AS (
    SELECT raw_row_id, regexp_replace(COLUMNS(* EXCLUDE (raw_row_id)), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    FROM raw_purchase_orders
), prices AS (
    WITH raw_purchase_orders AS (SELECT * FROM stripped)
    SELECT * FROM $checked_cells WHERE column_name LIKE '%price'
)
SELECT column_name, count(text) AS non_null, count(*) FILTER (failed) AS unparseable_count,
    count(*) FILTER (amount = 0) AS zero_count, count(*) FILTER (amount < 0) AS negative_count,
    min(amount) AS min_price, max(amount) AS max_price
FROM prices
GROUP BY ALL
