-- The accepted lines with the fiscal year in which they were created, whatever the date.
SELECT *,
    format('{}-{}', year(creation_date + INTERVAL 6 MONTH) - 1, year(creation_date + INTERVAL 6 MONTH)) AS year_created
FROM staging_purchase_orders
