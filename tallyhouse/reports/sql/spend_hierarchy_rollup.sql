-- Spend at every level of the commodity hierarchy.
WITH paths AS (
    SELECT supplier_code, total_price,
        if(regexp_full_match(unspsc_code, '[0-9]{8}'),
            ['all'] || [rpad(unspsc_code[:digits], 8, '0') FOR digits IN [2, 4, 6, 8]],
            ['all', '(unclassified)']) AS path
    FROM star_lines
)
SELECT ['total', 'segment', 'family', 'class', 'commodity'][depth] AS code_level, path[depth] AS code,
    path[depth - 1] AS parent_code,
    sum(total_price) AS total_spend, count(*) AS line_count, count(DISTINCT supplier_code) AS supplier_count
FROM (SELECT *, generate_subscripts(path, 1) AS depth FROM paths)
GROUP BY ALL
