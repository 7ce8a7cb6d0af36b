-- Spend and its share per acquisition method.
SELECT acquisition_method, sum(total_price) AS total_spend, count(*) AS line_count,
    total_spend / (SELECT nullif(sum(total_price), 0) FROM star_lines) AS spend_share
FROM star_lines
GROUP BY acquisition_method
