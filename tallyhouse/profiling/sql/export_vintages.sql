-- The rows of the re-exported year in both exports.
SELECT *
FROM (SELECT false AS is_new, * FROM raw_purchase_orders UNION ALL SELECT true, * FROM po_reexport)
WHERE trim(fiscal_year, ' ') = '2014-2015'
