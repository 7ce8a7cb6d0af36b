-- The lines of every order's current version.
WITH current AS (
    SELECT *
    FROM accepted_messages
    WHERE department_name || purchase_order_number IS NOT NULL
    QUALIFY changed_at = max(changed_at) OVER (PARTITION BY department_name, purchase_order_number)
)
SELECT origin, raw_row_id AS row_id, department_name, purchase_order_number, supplier_code, creation_date, total_price
FROM (
    SELECT 'feed' AS origin, * FROM current
    UNION ALL BY NAME
    SELECT 'export' AS origin, * FROM staging_purchase_orders
    ANTI JOIN current USING (department_name, purchase_order_number)
)
