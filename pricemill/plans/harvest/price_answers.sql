-- The rows of the newest answer to every prices request, listed or not.
SELECT
    drug_id, drug_name, qty, pos, pharmacy_id, pharmacy_name, type, price,
    if(price IS NULL, 'NO_PRICE', 'OK') AS price_status,
    seq
FROM {{stream_price_rows}}
WHERE seq IN (
    SELECT max(seq)
    FROM {{distinct_attempts}}
    WHERE phase = 'prices' AND (doc ->> '$.data.apiV4Prices') IS NOT NULL
    GROUP BY drug_name, drug_id, qty
)
