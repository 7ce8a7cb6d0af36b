-- Suspect texts after their last successful repair pass.
WITH RECURSIVE cells AS (
    SELECT raw_row_id,
        unnest(['supplier_name', 'commodity_title', 'item_name', 'item_description']) AS column_name,
        unnest([trim(supplier_name, ' '), trim(commodity_title, ' '), item_name, item_description]) AS text
    FROM raw_purchase_orders
), layers AS (
    SELECT *, 0 AS passes FROM cells WHERE regexp_matches(text, '[ÃÂâ]')
    UNION ALL
    SELECT raw_row_id, column_name,
        try(decode(unhex(array_to_string([printf('%02x', unicode(c)) FOR c IN string_split(text, '')], '')))),
        passes + 1
    FROM layers
    WHERE passes < 5 AND regexp_matches(text, '[ÃÂâ]') AND NOT regexp_matches(text, '[^\x00-\xFF]')
)
SELECT raw_row_id, column_name, text AS repaired, passes, regexp_matches(text, '[ÃÂâ]') AS still_suspect
FROM layers
WHERE text IS NOT NULL
QUALIFY passes = max(passes) OVER (PARTITION BY raw_row_id, column_name)
