SELECT
    phase, session_id,
    count(*) FILTER (contains(line, ' - INFO - Request parameters: ')) AS requests,
    count(*) FILTER (contains(line, ' - ERROR - Request failed at row ')) AS failures,
    min(line_time) AS started_at,
    max(line_time) AS last_active_at,
    contains(arg_max(line, seq), 'Scraping process completed.') AS completed
FROM {{timed_lines}}
GROUP BY ALL
