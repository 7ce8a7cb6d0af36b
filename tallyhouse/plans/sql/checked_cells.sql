-- Each raw cell that a hard rule looks at, with its typed value and whether it fails the rule.
WITH cells AS (
    SELECT raw_row_id,
        unnest([1, 2, 3, 4, 5, 6]) AS rule_number,
        unnest(['creation_date', 'purchase_date', 'calcard', 'quantity', 'unit_price', 'total_price']) AS column_name,
        unnest([creation_date, purchase_date, calcard, quantity, unit_price, total_price]) AS text
    FROM raw_purchase_orders
), typed AS (
    SELECT *,
        if(column_name = 'quantity', trim(text, ' '), translate(trim(text, ' '), '()$,', '')) AS digits,
        if(regexp_full_match(digits, '-?[0-9]+([.][0-9]+)?'), try_cast(digits AS DECIMAL(20, 6)), NULL) AS number,
        if(trim(text, ' ') LIKE '(%)', -number, number) AS amount,
        if(regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND text NOT LIKE '%/0000',
            try_strptime(text, '%m/%d/%Y')::DATE, NULL) AS day
    FROM cells
)
SELECT raw_row_id, rule_number, column_name, text, amount, day,
    CASE
        WHEN text IS NULL THEN column_name IN ('creation_date', 'calcard')
        WHEN column_name = 'calcard' THEN text NOT IN ('YES', 'NO')
        WHEN column_name LIKE '%date' THEN day IS NULL
        ELSE amount IS NULL
    END AS failed
FROM typed
