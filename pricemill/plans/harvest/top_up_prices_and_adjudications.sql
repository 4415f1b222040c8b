WITH new_prices AS (
    SELECT * FROM {{harvest_prices}} ANTI JOIN price_rows USING (drug_name, drug_id, qty)
), requests AS (
    SELECT drug_name, drug_id, qty, pharmacy_id FROM {{work_lists}} WHERE phase = 'adj'
    UNION
    SELECT drug_name, drug_id, qty, pharmacy_id FROM new_prices WHERE type = 'COUPON'
    EXCEPT
    SELECT drug_name, drug_id, qty, pharmacy_id FROM adj_rows
)
SELECT 'prices' AS phase, drug_name, drug_id, qty, pharmacy_id, pos, pharmacy_name, type, price
FROM new_prices
UNION ALL BY NAME
SELECT 'adj' AS phase, requests.*, 1 AS pos, 'COUPON' AS type, group_id, bin, pcn
FROM requests LEFT JOIN {{adj_answers}} USING (drug_name, drug_id, qty, pharmacy_id)
WHERE seq IS NOT NULL OR pharmacy_id IS NULL
