-- Median unit prices per commodity and supplier, and per commodity.
WITH prices AS (
    SELECT unspsc_code, supplier_code, unit_price::DOUBLE AS price,
        count(*) OVER (PARTITION BY unspsc_code) AS code_lines,
        median(price) OVER (PARTITION BY unspsc_code) AS code_median
    FROM star_lines
    WHERE unit_price > 0 AND regexp_full_match(unspsc_code, '[0-9]{8}')
)
SELECT unspsc_code, supplier_code, count(*) AS line_count, median(price) AS supplier_median, code_lines, code_median,
    supplier_median / code_median AS price_ratio
FROM prices
WHERE supplier_code IS NOT NULL
GROUP BY unspsc_code, supplier_code, code_lines, code_median
