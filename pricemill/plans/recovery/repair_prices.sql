WITH merged AS (
    SELECT *, line_no AS place FROM price_rows
    UNION ALL BY NAME
    SELECT
        a.* REPLACE (coalesce(price::VARCHAR, 'No Price Found') AS price),
        failure_id,
        anchor_line_no AS place
    FROM {{price_answers}} a JOIN {{first_failures}} USING (drug_name, drug_id, qty)
    WHERE phase = 'prices'
)
SELECT
    row_number() OVER (ORDER BY place NULLS LAST, failure_id NULLS FIRST, pos) AS position,
    line_no, failure_id, drug_id, drug_name, qty, pharmacy_id, pharmacy_name, type, price
FROM merged
