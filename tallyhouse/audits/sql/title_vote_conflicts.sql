-- The titles of every code that has several.
SELECT * FROM title_votes QUALIFY count(*) OVER (PARTITION BY code_level, code) > 1
