-- Firms as the transitive closure of shared names. Only fit for small data.
WITH RECURSIVE lines AS (
    SELECT supplier_code, total_price, nullif(lower(regexp_replace(supplier_name, '[^A-Za-z0-9]', '', 'g')), '') AS form
    FROM staging_purchase_orders
    WHERE supplier_code <> ''
), spellings AS (
    SELECT DISTINCT supplier_code AS code, form FROM lines
), reachable (supplier_code, other) AS (
    SELECT code, code FROM spellings
    UNION
    SELECT supplier_code, there.code
    FROM reachable
    JOIN spellings AS here ON here.code = other
    JOIN spellings AS there USING (form)
), spend AS (
    SELECT supplier_code AS other, sum(total_price) AS spend FROM lines GROUP BY ALL
)
SELECT supplier_code, min(other) AS firm_code, count(*) AS code_count, sum(spend) AS firm_spend
FROM reachable
JOIN spend USING (other)
GROUP BY ALL
