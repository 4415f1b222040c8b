-- The entries of all four work lists, ordered within a phase by `line_no` and `pos`.
SELECT 'info' AS phase, line_no, 1 AS pos, drug_name
FROM drug_names
WHERE drug_name IS NOT NULL
UNION ALL BY NAME
SELECT 'combos' AS phase, line_no, 1 AS pos, drug_name, drug_id
FROM info_rows
WHERE drug_name IS NOT NULL AND drug_id IS NOT NULL
UNION ALL BY NAME
SELECT
    'prices' AS phase, line_no, generate_subscripts(list, 1) AS pos, drug_name, drug_id,
    unnest(list) AS qty
FROM {{quantity_lists}}
WHERE drug_name IS NOT NULL AND drug_id IS NOT NULL
UNION ALL BY NAME
SELECT 'adj' AS phase, line_no, 1 AS pos, drug_name, drug_id, qty, pharmacy_id
FROM price_rows
WHERE type = 'COUPON' AND drug_name IS NOT NULL AND drug_id IS NOT NULL AND qty IS NOT NULL
