-- Pairs of codes that share a line's list.
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY unspsc_code) AS lines FROM bridge_po_classification
)
SELECT a.unspsc_code AS code_a, b.unspsc_code AS code_b, count(*) AS pair_lines, a.lines AS lines_a, b.lines AS lines_b,
    pair_lines * (SELECT count(DISTINCT raw_row_id) FROM listed) / (lines_a * lines_b) AS lift
FROM listed AS a
JOIN listed AS b USING (raw_row_id)
WHERE code_a < code_b
GROUP BY code_a, code_b, lines_a, lines_b
