-- Every attempt with only the request fields of its phase, and whether it is an answer.
SELECT
    seq, phase, drug_name,
    if(phase = 'info', NULL, drug_id) AS drug_id,
    if(phase IN ('prices', 'adj'), qty, NULL) AS qty,
    if(phase = 'adj', pharmacy_id, NULL) AS pharmacy_id,
    (doc ->> '$.data.drugConcept.selected_index')::BIGINT AS selected,
    coalesce(CASE phase
        WHEN 'info' THEN json_array_length(doc, '$.errors') > 0 OR (
            selected >= 0 AND (doc ->> '$.data.drugConcept.choices[*]')[selected + 1] IS NOT NULL
        )
        WHEN 'prices' THEN (doc ->> '$.data.apiV4Prices') IS NOT NULL
        ELSE (doc ->> '$.data') IS NOT NULL
    END, false) AS is_answer
FROM {{distinct_attempts}}
WHERE phase <> 'adj' OR pharmacy_id IS NOT NULL
