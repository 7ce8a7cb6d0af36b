-- Stated against derived fiscal years.
SELECT fiscal_year AS stated_year, year_created AS derived_year, sum(total_price) AS total_spend,
    count(*) AS line_count, fiscal_year = year_created AS agrees
FROM dated_lines
GROUP BY ALL
