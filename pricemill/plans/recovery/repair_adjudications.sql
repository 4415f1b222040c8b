WITH merged AS (
    SELECT *, line_no AS place FROM adj_rows
    UNION ALL BY NAME
    SELECT a.*, failure_id, anchor_line_no AS place
    FROM {{adj_answers}} a JOIN {{first_failures}} USING (drug_name, drug_id, qty, pharmacy_id)
    WHERE phase = 'adj'
)
SELECT
    row_number() OVER (ORDER BY place NULLS LAST, failure_id NULLS FIRST) AS position,
    line_no, failure_id, drug_name, drug_id, qty, pharmacy_id, group_id, bin, pcn, type
FROM merged
