-- The days of the calendar.
SELECT DATE '2000-01-01' + range::INTEGER AS date_key,
    year(date_key)::INTEGER AS year,
    quarter(date_key)::INTEGER AS quarter,
    format('{}-Q{}', year, quarter) AS quarter_label,
    month(date_key)::INTEGER AS month,
    monthname(date_key) AS month_name,
    day(date_key)::INTEGER AS day,
    dayofweek(date_key)::INTEGER AS day_of_week,
    dayname(date_key) AS day_name,
    day_name LIKE 'S%' AS is_weekend,
    format('{}-{}', year + month // 7 - 1, year + month // 7) AS fiscal_year,
    (quarter + 1) % 4 + 1 AS fiscal_quarter
FROM range(DATE '2016-07-01' - DATE '2000-01-01')
