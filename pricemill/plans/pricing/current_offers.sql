-- The latest usable price per pack, pharmacy and type.
SELECT *
FROM {{usable_prices}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY drug_id, qty, pharmacy_id, type ORDER BY fetched_at DESC, line_no DESC
)
