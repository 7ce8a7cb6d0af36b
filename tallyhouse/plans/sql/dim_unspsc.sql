-- The codes with the winning titles of their segment and family.
SELECT unspsc_code, code_length, is_full_code,
    segment_code,
    (SELECT title FROM title_votes WHERE is_winner AND code_level = 'segment' AND code = segment_code) AS segment_title,
    family_code,
    (SELECT title FROM title_votes WHERE is_winner AND code_level = 'family' AND code = family_code) AS family_title,
    class_code, class_title, commodity_title, COLUMNS('^title_')
FROM transform_unspsc_codes
