-- How the stated hierarchy agrees with the digits of the code.
WITH levels AS (
    SELECT normalized_unspsc AS code, regexp_full_match(normalized_unspsc, '[0-9]{8}') AS is_full,
        unnest(['segment', 'family', 'class']) AS code_level,
        unnest([segment, family, class]) <> rpad(normalized_unspsc[:unnest([2, 4, 6])], 8, '0') AS differs
    FROM staging_purchase_orders
)
SELECT code_level,
    count(differs) FILTER (NOT is_full) AS underivable_lines,
    count(differs) FILTER (is_full) AS compared_lines,
    count(*) FILTER (is_full AND differs) AS mismatch_lines,
    count(DISTINCT code) FILTER (is_full AND differs) AS mismatch_codes
FROM levels
GROUP BY ALL
