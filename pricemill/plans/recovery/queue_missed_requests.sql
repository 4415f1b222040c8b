WITH stored AS (
    SELECT 'info' AS phase, line_no, drug_name FROM info_rows
    UNION ALL BY NAME SELECT 'combos' AS phase, line_no, drug_name FROM combo_rows
    UNION ALL BY NAME SELECT 'prices' AS phase, line_no, drug_name, drug_id, qty FROM price_rows
    UNION ALL BY NAME
    SELECT 'adj' AS phase, line_no, drug_name, drug_id, qty, pharmacy_id FROM adj_rows
), last_rows AS (
    SELECT json_array(phase, drug_name, drug_id, qty, pharmacy_id) AS unit, max(line_no) AS last_row
    FROM stored
    GROUP BY unit
), entries AS (
    SELECT *,
        json_array(phase, drug_name, drug_id, qty, pharmacy_id) AS request,
        last_value(last_row IGNORE NULLS) OVER (PARTITION BY phase ORDER BY line_no, pos)
            AS anchor_line_no
    FROM {{work_lists}}
    LEFT JOIN last_rows ON unit
        = json_array(phase, drug_name, if(phase = 'combos', NULL, drug_id), qty, pharmacy_id)
), mentions AS (
    SELECT seq, evidence, json_array(
        phase, drug_name, if(phase = 'info', NULL, drug_id),
        if(phase IN ('prices', 'adj'), qty, NULL), if(phase = 'adj', pharmacy_id, NULL)
    ) AS request
    FROM (
        SELECT *, 'ANSWERED' AS evidence FROM {{parse_run_log}} WHERE kind = 'REQUEST'
        UNION ALL BY NAME SELECT *, 'FAILED' AS evidence FROM {{logged_failures}}
        UNION ALL BY NAME SELECT *, 'REACHED' AS evidence FROM failed_requests
        UNION ALL BY NAME SELECT *, 'REACHED' AS evidence FROM {{work_after_checkpoints}}
    )
), known AS (
    SELECT request, bool_or(evidence = 'REACHED') AS is_reached, arg_max(evidence, seq) AS last_word
    FROM mentions
    GROUP BY request
)
SELECT phase, drug_name, drug_id, qty, pharmacy_id, coalesce(last_word, 'UNLOGGED') AS evidence,
    line_no, anchor_line_no
FROM entries LEFT JOIN known USING (request)
WHERE last_row IS NULL AND is_reached IS NOT TRUE
    AND (phase <> 'adj' OR pharmacy_id IS NOT NULL)
    AND (phase <> 'combos' OR evidence <> 'ANSWERED')
QUALIFY row_number() OVER (PARTITION BY request ORDER BY line_no, pos) = 1
