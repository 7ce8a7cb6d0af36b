-- The runs of days on which a supplier's qualifications stayed the same.
WITH days AS (
    SELECT supplier_code, creation_date, supplier_qualifications
    FROM staging_purchase_orders
    WHERE supplier_code IS NOT NULL
    QUALIFY raw_row_id = max(raw_row_id) OVER (PARTITION BY supplier_code, creation_date)
), islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY supplier_code ORDER BY creation_date)
            - row_number() OVER (PARTITION BY supplier_code, supplier_qualifications ORDER BY creation_date) AS island
    FROM days
), runs AS (
    SELECT supplier_code, supplier_qualifications, island, min(creation_date) AS valid_from FROM islands GROUP BY ALL
)
SELECT supplier_code, row_number() OVER in_time::INTEGER AS version_number, supplier_qualifications, valid_from,
    lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM runs
WINDOW in_time AS (PARTITION BY supplier_code ORDER BY valid_from)
