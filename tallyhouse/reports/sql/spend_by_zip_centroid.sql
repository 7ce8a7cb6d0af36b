-- Spend per supplier location.
SELECT location_lat, location_lon, count(DISTINCT supplier_code) AS supplier_count, count(*) AS line_count,
    sum(total_price) AS total_spend
FROM star_lines
LEFT JOIN (SELECT * FROM dim_supplier WHERE location_lat + location_lon IS NOT NULL) USING (supplier_code)
GROUP BY ALL
