WITH counted AS (
    SELECT
        *,
        count(*) FILTER (succeeded) OVER (PARTITION BY phase, session_id ORDER BY seq) AS so_far,
        count(*) FILTER (succeeded) OVER (PARTITION BY phase, session_id) AS in_all
    FROM {{distinct_attempts}}
)
SELECT
    phase, session_id,
    min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS failures,
    min(captured_at) AS started_at, max(captured_at) AS ended_at,
    so_far < in_all AS recovered
FROM counted
WHERE NOT succeeded
GROUP BY phase, session_id, so_far, in_all
HAVING count(*) >= 3
