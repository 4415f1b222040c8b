WITH merged AS (
    SELECT *, line_no AS place FROM info_rows
    UNION ALL BY NAME
    SELECT a.*, failure_id, anchor_line_no AS place
    FROM {{info_answers}} a JOIN {{first_failures}} USING (drug_name)
    WHERE phase = 'info' AND outcome = 'OK'
)
SELECT
    row_number() OVER (ORDER BY place NULLS LAST, failure_id NULLS FIRST) AS position,
    line_no, failure_id, drug_name, drug_id, drug_class, sub_name, schedule, description, image_url
FROM merged
