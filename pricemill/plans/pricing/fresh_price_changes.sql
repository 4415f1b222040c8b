WITH fresh AS (
    SELECT drug_id, qty, max(seq) AS seq
    FROM {{distinct_attempts}}
    WHERE phase = 'prices' AND (doc ->> '$.data.apiV4Prices') IS NOT NULL
    GROUP BY ALL
), new_prices AS (
    SELECT drug_id, qty, pharmacy_id, type, arg_max(price, pos) AS new_price
    FROM {{stream_price_rows}}
    WHERE seq IN (SELECT seq FROM fresh) AND pharmacy_id <> 0 AND price > 0
    GROUP BY ALL
), old_prices AS (
    SELECT drug_id, qty, pharmacy_id, type, arg_max(price, line_no) AS old_price
    FROM {{usable_prices}}
    JOIN (SELECT drug_id, qty, max(fetched_at) AS fetched_at FROM price_rows GROUP BY ALL)
        USING (drug_id, qty, fetched_at)
    GROUP BY ALL
), compared AS (
    FROM old_prices FULL JOIN new_prices USING (drug_id, qty, pharmacy_id, type)
)
SELECT
    drug_id, qty, pharmacy_id, type,
    CASE
        WHEN old_price IS NULL THEN 'ADDED'
        WHEN new_price IS NULL THEN 'DROPPED'
        WHEN new_price > old_price THEN 'RAISED'
        ELSE 'LOWERED'
    END AS change,
    old_price, new_price, (new_price - old_price)::DECIMAL(12, 2) AS difference, seq
FROM compared JOIN fresh USING (drug_id, qty)
WHERE old_price IS DISTINCT FROM new_price
