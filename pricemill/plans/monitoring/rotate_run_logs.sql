SELECT DISTINCT seq, phase, session_id, if(age = 1, 'current', 'previous') AS slot, line
FROM (SELECT *, dense_rank() OVER (PARTITION BY phase ORDER BY session_id DESC) AS age FROM run_log)
WHERE age <= 2
