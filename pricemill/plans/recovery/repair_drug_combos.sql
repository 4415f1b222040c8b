WITH merged AS (
    SELECT *, line_no AS place FROM combo_rows
    UNION ALL BY NAME
    SELECT a.* REPLACE (lower(qtys::VARCHAR) AS qtys), failure_id, anchor_line_no AS place
    FROM {{combo_answers}} a
    JOIN {{first_failures}} f ON f.drug_name = a.drug_name AND f.drug_id = a.request_drug_id
    WHERE phase = 'combos'
)
SELECT
    row_number() OVER (ORDER BY place NULLS LAST, failure_id NULLS FIRST, pos) AS position,
    line_no, failure_id, drug_id, drug_name, generic_status, form, dosage, qtys
FROM merged
