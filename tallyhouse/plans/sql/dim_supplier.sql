-- The named suppliers with the greatest of each address value.
SELECT supplier_code, named.supplier_name, max(COLUMNS('^(supplier_zip5|is_foreign_zip|location_lat|location_lon)$'))
FROM staging_purchase_orders
JOIN transform_supplier_canonical AS named USING (supplier_code)
GROUP BY ALL
