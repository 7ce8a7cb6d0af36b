-- The 99.9th percentile of the staged total prices, in exact arithmetic.
WITH sorted AS (
    SELECT list(total_price ORDER BY total_price) AS prices, 0.999 * (count(*) - 1) + 1 AS place
    FROM staging_purchase_orders
    WHERE total_price IS NOT NULL
)
SELECT prices[floor(place)::BIGINT] AS below,
    below + (prices[ceil(place)::BIGINT] - below) * (place - floor(place))::DECIMAL(4, 3) AS threshold
FROM sorted
