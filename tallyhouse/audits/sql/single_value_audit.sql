-- How many values each attribute has per supplier or order number.
WITH per_supplier AS (
    SELECT count(DISTINCT COLUMNS('^supplier_(name|zip5|qualifications)$|^is_foreign_zip$|^location_(lat|lon)$'))
    FROM staging_purchase_orders
    WHERE supplier_code IS NOT NULL
    GROUP BY supplier_code
), per_order AS (
    SELECT count(DISTINCT COLUMNS('^(department_name|supplier_code|creation_date)$'))
    FROM staging_purchase_orders
    WHERE purchase_order_number IS NOT NULL
    GROUP BY purchase_order_number
), counts (key_column, attribute_column, n) AS (
    SELECT 'supplier_code', * FROM (UNPIVOT per_supplier ON COLUMNS(*))
    UNION ALL SELECT 'purchase_order_number', * FROM (UNPIVOT per_order ON COLUMNS(*))
)
SELECT key_column, attribute_column, count(*) AS key_count, count(*) FILTER (n > 1) AS multi_valued_keys,
    max(n) AS max_values
FROM counts
GROUP BY ALL
