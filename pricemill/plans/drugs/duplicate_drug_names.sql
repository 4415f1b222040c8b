SELECT
    drug_name, count(*) AS occurrences, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM drug_names
WHERE drug_name IS NOT NULL
GROUP BY drug_name
HAVING count(*) > 1
