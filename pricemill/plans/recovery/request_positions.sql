WITH entries AS (
    SELECT *, lead(line_no) OVER (PARTITION BY phase ORDER BY line_no) AS following_line_no
    FROM {{work_lists}}
    WHERE phase IN ('info', 'adj')
)
SELECT
    phase, drug_name, drug_id, qty, pharmacy_id,
    count(*) AS occurrences,
    min(line_no) AS first_line_no,
    max(line_no) AS last_line_no,
    last(following_line_no ORDER BY line_no) AS next_line_no
FROM entries
GROUP BY ALL
