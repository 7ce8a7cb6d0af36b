-- The raw rows that break a hard rule.
SELECT raw_row_id,
    string_agg(
        format('{} {}: {}', column_name, if(column_name = 'calcard', 'not in {YES,NO}', 'unparseable'),
            ifnull(text, '<null>')),
        '; ' ORDER BY rule_number
    ) AS reason
FROM checked_cells
WHERE failed
GROUP BY ALL
