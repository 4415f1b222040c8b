WITH phases(step, phase, result_rows) AS (
    SELECT 1, 'info', count(*) FROM info_rows
    UNION ALL SELECT 2, 'combos', count(*) FROM combo_rows
    UNION ALL SELECT 3, 'prices', count(*) FROM price_rows
    UNION ALL SELECT 4, 'adj', count(*) FROM adj_rows
), logs AS (
    SELECT phase, last(line ORDER BY session_id, seq) AS last_line FROM run_log GROUP BY phase
), counted AS (
    SELECT
        step, phase,
        count(is_done) AS wanted,
        count(*) FILTER (is_done) AS done,
        wanted - done AS missing,
        result_rows,
        coalesce(contains(last_line, 'Scraping process completed.'), false) AS log_complete,
        result_rows > 0 AND missing = 0 AND log_complete AS complete
    FROM phases LEFT JOIN logs USING (phase) LEFT JOIN {{wanted_requests}} USING (phase)
    GROUP BY step, phase, result_rows, last_line
)
SELECT
    * EXCLUDE (step),
    step IS NOT DISTINCT FROM (SELECT min(step) FROM counted WHERE NOT complete) AS run_next
FROM counted
