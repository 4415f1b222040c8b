-- The newest answer to every adj request that names a pharmacy, listed or not.
SELECT
    drug_name, drug_id, qty, pharmacy_id,
    doc ->> '$.data.coupon.adjudication_info.group_id' AS group_id,
    doc ->> '$.data.coupon.adjudication_info.bin' AS bin,
    doc ->> '$.data.coupon.adjudication_info.pcn' AS pcn,
    'COUPON' AS type,
    if((doc ->> '$.data.coupon.adjudication_info') IS NULL, 'NO_ROUTING', 'OK') AS outcome,
    seq
FROM {{distinct_attempts}}
WHERE phase = 'adj' AND pharmacy_id IS NOT NULL AND (doc ->> '$.data') IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY drug_name, drug_id, qty, pharmacy_id)
