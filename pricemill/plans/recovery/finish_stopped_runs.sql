WITH entries AS (
    SELECT
        *,
        phase = 'adj' AND pharmacy_id IS NULL AS needs_no_capture,
        if(needs_no_capture OR seq IS NOT NULL, 'REQUEST', 'FAILURE') AS kind,
        if(needs_no_capture, 1, row_count) AS rows_added
    FROM {{work_after_checkpoints}}
    LEFT JOIN {{tried_requests}}
        ON request = json_array(phase, drug_name, drug_id, qty, pharmacy_id)
    WHERE rows_added IS NOT NULL
    UNION ALL BY NAME
    SELECT
        unnest(['info', 'combos', 'prices', 'adj']) AS phase, 'COMPLETED' AS kind, 0 AS rows_added
)
SELECT
    phase, row_number() OVER so_far AS line_pos, kind, batch_no,
    drug_name, drug_id, qty, pharmacy_id, rows_added,
    if(kind = 'FAILURE', sum(rows_added) OVER so_far > 0, NULL) AS had_success
FROM entries
WINDOW so_far AS (PARTITION BY phase ORDER BY position NULLS LAST)
