-- How postcodes and locations agree.
SELECT count(supplier_zip_code_raw || location_zip) AS both_present,
    count(supplier_zip_code_raw) - both_present AS zip_only,
    count(location_zip) - both_present AS location_only,
    count(*) FILTER (supplier_zip_code_raw <> location_zip) AS mismatch_lines,
    count(DISTINCT location_zip) AS distinct_zips,
    count(DISTINCT location_zip) FILTER (points > 1) AS zips_with_several_points
FROM (
    SELECT *, count(DISTINCT location_lat || ' ' || location_lon) OVER (PARTITION BY location_zip) AS points
    FROM staging_purchase_orders
)
