-- Odd values per column.
SELECT column_name,
    count(*) FILTER (regexp_matches(value[1] || value[-1], '[\pZ\t-\r\x85]')) AS padded_count,
    count(*) FILTER (regexp_matches(value, '[\r\n]')) AS line_break_count,
    count(*) FILTER (regexp_matches(value, '[ÃÂâ]')) AS mojibake_count,
    if(holds_amounts, count(*) FILTER (regexp_matches(value, '[,$]')), NULL) AS currency_count,
    if(holds_amounts, count(*) FILTER (regexp_full_match(value, '\(.*\)\n?')), NULL) AS parenthesized_count
FROM (SELECT *, column_name IN ('quantity', 'unit_price', 'total_price') AS holds_amounts FROM raw_cells)
GROUP BY column_name, holds_amounts
