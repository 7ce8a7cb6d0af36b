-- The current and the first version of every order in the feed.
SELECT department_name, purchase_order_number,
    row_number() OVER versions AS version_count, changed_at, count(*) AS line_count, sum(total_price) AS total_spend,
    first_value(sum(total_price)) OVER versions AS first_spend
FROM accepted_messages
WHERE department_name || purchase_order_number IS NOT NULL
GROUP BY department_name, purchase_order_number, changed_at
WINDOW versions AS (PARTITION BY department_name, purchase_order_number ORDER BY changed_at)
QUALIFY lead(changed_at) OVER versions IS NULL
