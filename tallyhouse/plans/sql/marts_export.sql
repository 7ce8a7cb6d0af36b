-- What each exported table must hold when read back, in either format.
WITH records (table_name, record) AS (
    SELECT 'dim_date', to_json(dim_date) FROM dim_date
    UNION ALL SELECT 'dim_department', to_json(dim_department) FROM dim_department
    UNION ALL SELECT 'dim_supplier', to_json(dim_supplier) FROM dim_supplier
    UNION ALL SELECT 'dim_unspsc', to_json(dim_unspsc) FROM dim_unspsc
    UNION ALL SELECT 'fact_purchase_orders', to_json(fact_purchase_orders) FROM fact_purchase_orders
    UNION ALL SELECT 'bridge_po_classification', to_json(bridge_po_classification) FROM bridge_po_classification
), cells AS (
    SELECT table_name, unnest(json_keys(record)) AS name, unnest(json_type(record, '$.*')) AS kind,
        unnest(record ->> '$.*') AS text
    FROM records
), sizes AS (
    SELECT table_name, count(*) FILTER (kind = 'NULL') AS nulls,
        sum(length(text)) FILTER (kind = 'VARCHAR' AND name NOT LIKE '%date_key') AS length
    FROM cells
    GROUP BY ALL
)
SELECT table_name, unnest(['csv', 'parquet']) AS file_format, row_count, ifnull(sizes.nulls, 0) AS null_cells,
    ifnull(sizes.length, 0)::BIGINT AS text_length, total_spend
FROM table_inventory
LEFT JOIN sizes USING (table_name)
WHERE regexp_matches(table_name, '^(dim|fact|bridge)_')
