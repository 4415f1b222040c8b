-- The first failure of each queued request, with its anchor's line.
SELECT * EXCLUDE (phase, match_count, verdict), requests.phase
FROM (
    SELECT
        phase,
        drug_name,
        if(phase = 'info', NULL, drug_id) AS drug_id,
        if(phase IN ('prices', 'adj'), qty, NULL) AS qty,
        if(phase = 'adj', pharmacy_id, NULL) AS pharmacy_id,
        min(failure_id) AS failure_id
    FROM failed_requests
    GROUP BY ALL
) requests
JOIN {{match_anchors}} USING (failure_id)
