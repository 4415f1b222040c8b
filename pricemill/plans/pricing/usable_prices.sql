-- The stored prices that are positive and have a pack and a real pharmacy.
SELECT *
FROM {{clean_price_rows}}
WHERE drug_id IS NOT NULL AND qty IS NOT NULL AND pharmacy_id IS NOT NULL AND price > 0
