WITH answers AS (
    SELECT drug_id, drug_name, qty, fetched_at AS answered_at FROM {{clean_price_rows}}
    UNION ALL
    SELECT drug_id, drug_name, qty, captured_at
    FROM {{distinct_attempts}}
    WHERE phase = 'prices' AND (doc ->> '$.data.apiV4Prices') IS NOT NULL
), aged AS (
    SELECT
        drug_id, drug_name, qty,
        max(answered_at) AS last_answered,
        epoch_us(max(max(answered_at)) OVER ()) - epoch_us(last_answered) AS micros
    FROM answers
    WHERE drug_id IS NOT NULL AND drug_name IS NOT NULL AND qty IS NOT NULL
    GROUP BY drug_id, drug_name, qty
)
SELECT * EXCLUDE (micros), (micros // 86400000000)::INTEGER AS age_days
FROM aged
WHERE micros > 30 * 86400000000
