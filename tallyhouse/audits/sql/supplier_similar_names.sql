-- Nearly equal names within a postcode, found by comparing every pair. Only fit for small data.
WITH forms AS (
    SELECT *, nullif(lower(regexp_replace(supplier_name, '[^A-Za-z0-9]', '', 'g')), '') AS form FROM dim_supplier
)
SELECT a.supplier_code AS code_a, b.supplier_code AS code_b, supplier_zip5,
    a.supplier_name AS name_a, b.supplier_name AS name_b, levenshtein(a.form, b.form)::INTEGER AS edit_distance
FROM forms AS a
JOIN forms AS b USING (supplier_zip5)
WHERE code_a < code_b AND edit_distance <= 2
