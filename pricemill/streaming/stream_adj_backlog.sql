WITH priced AS (
    SELECT drug_name, drug_id, qty, pharmacy_id, max(captured_at) AS priced_at
    FROM {{stream_price_rows}}
    WHERE type = 'COUPON' AND COLUMNS(['drug_name', 'drug_id', 'qty', 'pharmacy_id']) IS NOT NULL
    GROUP BY ALL
), routed AS (
    SELECT drug_name, drug_id, qty, pharmacy_id, max(captured_at) AS routed_at
    FROM {{distinct_attempts}}
    WHERE phase = 'adj' AND (doc ->> '$.data') IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN routed_at IS NULL THEN 'WAITING'
        WHEN routed_at < priced_at THEN 'OUTDATED'
        ELSE 'CURRENT'
    END AS state
FROM priced LEFT JOIN routed USING (drug_name, drug_id, qty, pharmacy_id)
