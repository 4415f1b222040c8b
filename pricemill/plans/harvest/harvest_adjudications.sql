WITH requests AS (
    SELECT DISTINCT drug_name, drug_id, qty, pharmacy_id FROM {{work_lists}} WHERE phase = 'adj'
)
SELECT * FROM {{adj_answers}} SEMI JOIN requests USING (drug_name, drug_id, qty, pharmacy_id)
UNION ALL BY NAME
SELECT *, 'COUPON' AS type, 'NO_PHARMACY' AS outcome FROM requests WHERE pharmacy_id IS NULL
