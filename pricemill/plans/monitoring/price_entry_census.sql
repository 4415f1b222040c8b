WITH results AS (
    SELECT seq, unnest(doc ->> '$.data.apiV4Prices.results[*]') AS result
    FROM {{distinct_attempts}}
    WHERE phase = 'prices'
), entries AS (
    SELECT seq, result ->> '$.pharmacy' AS pharmacy, unnest(result ->> '$.prices[*]') AS entry
    FROM results
)
SELECT
    entry ->> '$.type' AS type,
    CASE
        WHEN pharmacy IS NULL THEN 'NO_PHARMACY'
        WHEN type IS NULL OR type NOT IN ('COUPON', 'CASH', 'GOLD') THEN 'OTHER_TYPE'
        WHEN (entry ->> '$.price') IS NULL THEN 'NO_AMOUNT'
        ELSE 'KEPT'
    END AS fate,
    count(*) AS entry_count,
    count(DISTINCT seq) AS capture_count
FROM entries
GROUP BY ALL
