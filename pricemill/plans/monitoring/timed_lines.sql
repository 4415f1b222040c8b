-- Each log line once, with the valid time that it starts with.
SELECT DISTINCT
    *,
    try_strptime(
        regexp_extract(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}'), '%Y-%m-%d %H:%M:%S,%g'
    ) AS line_time
FROM run_log
