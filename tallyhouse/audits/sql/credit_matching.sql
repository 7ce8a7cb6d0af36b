-- Each credit with the latest charge that it could reverse.
SELECT credit.raw_row_id, credit.total_price, charge.raw_row_id AS charge_row_id,
    (credit.creation_date_key - charge.creation_date_key)::INTEGER AS days_after
FROM fact_purchase_orders AS credit
LEFT JOIN fact_purchase_orders AS charge
    ON charge.department_key = credit.department_key
    AND charge.supplier_code = credit.supplier_code
    AND charge.total_price = -credit.total_price
    AND charge.creation_date_key <= credit.creation_date_key
WHERE credit.is_credit
QUALIFY row_number() OVER (PARTITION BY credit.raw_row_id ORDER BY days_after, charge_row_id DESC) = 1
