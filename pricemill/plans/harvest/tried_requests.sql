-- Every request that was tried, with the `seq` and the number of rows of its newest answer.
SELECT request, seq, count(pos) AS row_count
FROM (
    SELECT
        json_array(phase, drug_name, drug_id, qty, pharmacy_id) AS request,
        max(seq) FILTER (is_answer) AS seq
    FROM {{judged_attempts}}
    GROUP BY request
)
LEFT JOIN {{answer_rows}} USING (seq)
GROUP BY request, seq
