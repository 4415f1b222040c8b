WITH checked AS (
    SELECT
        *,
        CASE
            WHEN phase NOT IN ('info', 'combos', 'prices', 'adj') THEN 'UNKNOWN_PHASE'
            WHEN drug_name IS NULL
                OR (drug_id IS NULL AND phase <> 'info')
                OR (qty IS NULL AND phase IN ('prices', 'adj'))
                OR (pharmacy_id IS NULL AND phase = 'adj') THEN 'MISSING_KEY'
            WHEN status IS NULL THEN 'NO_RESPONSE'
            WHEN status <> 200 THEN 'HTTP_ERROR'
            WHEN doc IS NULL THEN 'MALFORMED'
            WHEN json_array_length(doc, '$.errors') > 0 THEN 'API_ERROR'
            WHEN (doc ->> '$.data') IS NULL THEN 'NO_DATA'
            ELSE 'OK'
        END AS outcome
    FROM {{distinct_attempts}}
)
SELECT
    seq, phase, outcome,
    CASE outcome
        WHEN 'UNKNOWN_PHASE' THEN 'invalid'
        WHEN 'MISSING_KEY' THEN 'invalid'
        WHEN 'API_ERROR' THEN 'errors'
        WHEN 'OK' THEN 'accepted'
        ELSE 'failed'
    END AS route,
    CASE outcome
        WHEN 'NO_RESPONSE' THEN error
        WHEN 'HTTP_ERROR' THEN status::VARCHAR
        WHEN 'API_ERROR' THEN doc ->> '$.errors[0].message'
    END AS detail
FROM checked
