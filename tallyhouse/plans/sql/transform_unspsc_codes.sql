-- Every main or listed code with its hierarchy and its commonest titles.
WITH votes AS (
    SELECT unspsc_code, kind, title, count(*) AS lines
    FROM (
        UNPIVOT (SELECT normalized_unspsc AS unspsc_code, COLUMNS('_title$') FROM staging_purchase_orders)
        ON COLUMNS('_title$') INTO NAME kind VALUE title
    )
    GROUP BY ALL
), winners AS (
    SELECT unspsc_code, kind, first(title ORDER BY lines DESC, title) AS title, count(*) AS rivals
    FROM votes
    GROUP BY ALL
), seen AS (
    SELECT normalized_unspsc AS unspsc_code, true AS is_main FROM staging_purchase_orders
    UNION
    SELECT unspsc_code, false FROM transform_po_classification
)
SELECT unspsc_code,
    length(unspsc_code)::INTEGER AS code_length,
    regexp_full_match(unspsc_code, '[0-9]{8}') AS is_full_code,
    if(is_full_code, rpad(unspsc_code[:2], 8, '0'), NULL) AS segment_code,
    if(is_full_code, rpad(unspsc_code[:4], 8, '0'), NULL) AS family_code,
    if(is_full_code, rpad(unspsc_code[:6], 8, '0'), NULL) AS class_code,
    max(title) FILTER (kind = 'commodity_title') AS commodity_title,
    max(title) FILTER (kind = 'class_title') AS class_title,
    max(title) FILTER (kind = 'family_title') AS family_title,
    max(title) FILTER (kind = 'segment_title') AS segment_title,
    if(bool_or(is_main), 'from_normalized', 'code_only') AS title_source,
    if(bool_or(is_main), count(*) FILTER (rivals > 1) = 0, NULL) AS title_has_majority
FROM seen
LEFT JOIN winners USING (unspsc_code)
WHERE unspsc_code IS NOT NULL
GROUP BY unspsc_code
