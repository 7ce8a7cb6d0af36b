-- Spend per fiscal year and supplier qualification.
WITH lines AS (
    SELECT *, list_distinct(regexp_extract_all(supplier_qualifications, '[^ ]+')) AS held,
        sum(total_price) OVER (PARTITION BY fiscal_year) AS year_spend
    FROM star_lines
    WHERE fiscal_year IS NOT NULL
)
SELECT fiscal_year, qualification, sum(total_price) AS total_spend, count(*) AS line_count,
    count(DISTINCT supplier_code) AS supplier_count, total_spend / nullif(year_spend, 0) AS spend_share
FROM (SELECT *, unnest(if(len(held) > 0, held, ['(none)'])) AS qualification FROM lines)
GROUP BY fiscal_year, qualification, year_spend
