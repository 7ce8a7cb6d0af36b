-- The votes for each title at each level of the code hierarchy.
WITH papers AS (
    SELECT unnest(['commodity', 'class', 'family', 'segment']) AS code_level,
        unnest([normalized_unspsc, class, family, segment]) AS code,
        unnest([commodity_title, class_title, family_title, segment_title]) AS title
    FROM staging_purchase_orders
)
SELECT code_level, code, title, count(*) AS votes,
    row_number() OVER (PARTITION BY code_level, code ORDER BY count(*) DESC, title) = 1 AS is_winner
FROM papers
WHERE code || title IS NOT NULL
GROUP BY code_level, code, title
