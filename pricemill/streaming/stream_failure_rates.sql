SELECT
    phase,
    date_trunc('hour', captured_at) AS hour_start,
    count(*) AS attempts,
    count(*) FILTER (NOT succeeded) AS failures,
    count(*) FILTER (status IS NULL) AS no_response,
    count(*) FILTER (status IN (403, 429)) AS refused,
    failures / attempts AS failure_rate
FROM {{distinct_attempts}}
GROUP BY phase, hour_start
