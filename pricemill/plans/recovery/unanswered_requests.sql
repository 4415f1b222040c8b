WITH attempts AS (
    SELECT
        phase,
        drug_name,
        if(phase = 'info', NULL, drug_id) AS drug_id,
        if(phase IN ('prices', 'adj'), qty, NULL) AS qty,
        if(phase = 'adj', pharmacy_id, NULL) AS pharmacy_id,
        seq,
        CASE phase
            WHEN 'info' THEN seq IN (SELECT seq FROM {{info_answers}})
            WHEN 'prices' THEN (doc ->> '$.data.apiV4Prices') IS NOT NULL
            ELSE (doc ->> '$.data') IS NOT NULL
        END AS is_answer,
        CASE
            WHEN status IS NULL THEN concat_ws(': ', 'no response', nullif(error, ''))
            WHEN status <> 200 THEN 'HTTP status ' || status
            WHEN doc IS NULL THEN 'malformed body'
            ELSE 'no answer in the body'
        END AS reason
    FROM {{distinct_attempts}}
)
SELECT r.*, max(a.seq) AS seq, arg_max(a.reason, a.seq) AS reason
FROM {{remaining_work}} r
LEFT JOIN attempts a
    ON (r.phase, r.drug_name, r.drug_id, r.qty, r.pharmacy_id)
    IS NOT DISTINCT FROM (a.phase, a.drug_name, a.drug_id, a.qty, a.pharmacy_id)
WHERE r.phase <> 'adj' OR r.pharmacy_id IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (is_answer) = 0
