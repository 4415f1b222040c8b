WITH unsettled AS (
    FROM {{distinct_attempts}}
    QUALIFY NOT bool_or(succeeded) OVER (
        PARTITION BY phase, drug_name, drug_id, qty, pharmacy_id ORDER BY seq DESC
    )
)
SELECT
    phase, drug_name, drug_id, qty, pharmacy_id,
    count(*) AS open_failures,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    last(status ORDER BY seq) AS status,
    last(error ORDER BY seq) AS error
FROM unsettled
GROUP BY ALL
