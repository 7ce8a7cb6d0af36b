-- Suppliers with positive spend, ranked, with their accumulated spend.
SELECT supplier_code, row_number() OVER ranking AS spend_rank, total_spend,
    sum(total_spend) OVER ranking AS cumulative_spend,
    cumulative_spend / sum(total_spend) OVER () AS cumulative_share
FROM top_suppliers
WHERE total_spend > 0
WINDOW ranking AS (ORDER BY total_spend DESC, supplier_code)
