-- Spend per fiscal year.
SELECT fiscal_year, sum(total_price) AS total_spend, count(*) AS line_count
FROM star_lines
WHERE date_key IS NOT NULL
GROUP BY ALL
