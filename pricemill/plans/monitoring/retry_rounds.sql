WITH placed AS (
    SELECT
        *,
        count(*) FILTER (succeeded) OVER request - succeeded::INTEGER AS successes_before,
        lead(seq) OVER request IS NOT NULL AS is_followed
    FROM {{distinct_attempts}}
    WINDOW request AS (PARTITION BY phase, drug_name, drug_id, qty, pharmacy_id ORDER BY seq)
), numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY phase, drug_name, drug_id, qty, pharmacy_id, successes_before ORDER BY seq
        ) AS number
    FROM placed
)
SELECT
    phase,
    number::INTEGER AS attempt_no,
    count(*) AS attempts,
    count(*) FILTER (numbered.succeeded) AS succeeded,
    count(*) FILTER (NOT numbered.succeeded AND is_followed) AS retried,
    count(*) FILTER (NOT numbered.succeeded AND NOT is_followed) AS abandoned
FROM numbered
GROUP BY phase, number
