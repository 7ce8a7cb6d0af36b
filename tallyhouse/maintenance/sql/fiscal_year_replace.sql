-- Each fiscal year before and after 2014-2015 is replaced from the re-export.
WITH reexported AS (
    WITH raw_purchase_orders AS (SELECT * FROM po_reexport)
    SELECT * FROM $dated_lines
), lines (fiscal_year, price, was_stored, is_stored) AS (
    SELECT year_created, ifnull(total_price, 0), true, year_created <> '2014-2015' FROM dated_lines
    UNION ALL
    SELECT year_created, ifnull(total_price, 0), false, true FROM reexported WHERE year_created = '2014-2015'
)
SELECT fiscal_year, count(*) FILTER (was_stored) AS lines_before, count(*) FILTER (is_stored) AS lines_after,
    sum(if(was_stored, price, 0)) AS spend_before, sum(if(is_stored, price, 0)) AS spend_after
FROM lines
GROUP BY ALL
