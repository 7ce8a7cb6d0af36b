-- Spend per segment title.
SELECT ifnull(segment_title, '(unclassified)') AS segment_title, sum(total_price) AS total_spend, count(*) AS line_count
FROM star_lines
LEFT JOIN dim_unspsc USING (unspsc_code)
GROUP BY 1
