-- The fact's lines with their department and, within the calendar, the periods of their creation date.
SELECT *
FROM fact_purchase_orders
JOIN dim_department USING (department_key)
LEFT JOIN dim_date ON date_key = creation_date_key
