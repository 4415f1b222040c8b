WITH sessions AS (
    SELECT
        phase, session_id,
        count(DISTINCT seq) AS line_count,
        contains(arg_max(line, seq), 'Scraping process completed.') AS completed
    FROM run_log
    GROUP BY ALL
), last_requests AS (
    SELECT *, false AS completed
    FROM {{logged_requests}}
    QUALIFY seq = max(seq) OVER (PARTITION BY phase, session_id)
)
SELECT sessions.*, seq AS checkpoint_seq, drug_name, drug_id, qty, pharmacy_id, type
FROM sessions LEFT JOIN last_requests USING (phase, session_id, completed)
