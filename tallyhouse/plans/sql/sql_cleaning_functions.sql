-- What each cleaning rule makes of each raw column.
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT column_name, value, count(*) AS copies FROM raw_cells GROUP BY ALL
), layers AS (
    SELECT DISTINCT value, value AS text, 0 AS passes FROM cells
    UNION ALL
    SELECT value,
        try(decode(unhex(array_to_string([printf('%02x', unicode(c)) FOR c IN string_split(text, '')], '')))), passes + 1
    FROM layers
    WHERE passes < 5 AND regexp_matches(text, '[ÃÂâ]') AND NOT regexp_matches(text, '[^\x00-\xFF]')
), numbers AS (
    SELECT cells.*, rule_name,
        if(rule_name = 'safe_numeric', trim(value, ' '), translate(trim(value, ' '), '()$,', '')) AS digits,
        if(regexp_full_match(digits, '-?[0-9]+([.][0-9]+)?'), try_cast(digits AS DECIMAL(20, 6)), NULL) AS number,
        if(trim(value, ' ') LIKE '(%)', -number, number) AS result
    FROM cells, unnest(['parse_money', 'safe_numeric']) AS rules (rule_name)
), texts AS (
    SELECT cells.*, 'repair_mojibake' AS rule_name, arg_max(text, passes) AS result
    FROM cells LEFT JOIN layers USING (value) GROUP BY ALL
    UNION ALL
    SELECT *, 'collapse_whitespace', nullif(array_to_string(regexp_extract_all(value, '[^ \t-\r]+'), ' '), '') FROM cells
)
SELECT rule_name, column_name, sum(if(result IS NULL, 0, copies))::BIGINT AS result_count,
    sum(if(result IS NULL AND value IS NOT NULL, copies, 0))::BIGINT AS lost_count,
    sum(ifnull(result, 0) * copies) AS result_sum, NULL::BIGINT AS changed_count, NULL::BIGINT AS result_length
FROM numbers GROUP BY rule_name, column_name
UNION ALL
SELECT rule_name, column_name, sum(if(result IS NULL, 0, copies))::BIGINT,
    sum(if(result IS NULL AND value IS NOT NULL, copies, 0))::BIGINT, NULL,
    sum(if(result <> value, copies, 0))::BIGINT, sum(ifnull(length(result), 0) * copies)::BIGINT
FROM texts GROUP BY rule_name, column_name
