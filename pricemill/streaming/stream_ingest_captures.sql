SELECT
    phase, drug_name, drug_id, qty, pharmacy_id, seq, captured_at, body,
    count(*) OVER request AS answers
FROM {{distinct_attempts}}
WHERE succeeded AND phase IN ('info', 'combos', 'prices', 'adj')
WINDOW request AS (PARTITION BY phase, drug_name, drug_id, qty, pharmacy_id)
QUALIFY seq = max(seq) OVER request
