WITH records AS (
    SELECT failure_id, phase, unnest(last_success_row)
    FROM failed_requests
    WHERE last_success_row IS NOT NULL
    UNION ALL BY NAME SELECT *, 'info' AS phase FROM info_rows
    UNION ALL BY NAME SELECT *, 'combos' AS phase FROM combo_rows
    UNION ALL BY NAME SELECT *, 'prices' AS phase FROM price_rows WHERE pharmacy_id <> 0
    UNION ALL BY NAME SELECT *, 'adj' AS phase FROM adj_rows WHERE pharmacy_id <> 0
), contents AS (
    SELECT
        failure_id, line_no, phase,
        if(regexp_full_match(price, '\d+(\.\d+)?'), price, NULL)::DECIMAL(38, 20)::VARCHAR
            AS amount,
        CASE phase
            WHEN 'info' THEN json_array(
                drug_name, drug_id, drug_class, sub_name, schedule, description, image_url
            )
            WHEN 'combos' THEN json_array(drug_id, drug_name, generic_status, form, dosage, qtys)
            WHEN 'prices' THEN
                json_array(drug_id, drug_name, qty, pharmacy_id, pharmacy_name, type, amount)
            WHEN 'adj' THEN json_array(drug_name, drug_id, qty, pharmacy_id, group_id, bin, pcn)
        END::VARCHAR AS content
    FROM records
), matches AS (
    SELECT anchor.failure_id, stored.line_no
    FROM contents anchor JOIN contents stored USING (phase, content)
    WHERE anchor.failure_id IS NOT NULL AND stored.line_no IS NOT NULL
)
SELECT
    failure_id, phase,
    count(line_no) AS match_count,
    CASE
        WHEN bool_or(last_success_row IS NULL) THEN 'NO_ANCHOR'
        WHEN match_count = 0 THEN 'NOT_FOUND'
        WHEN match_count = 1 THEN 'UNIQUE'
        ELSE 'AMBIGUOUS'
    END AS verdict,
    if(match_count = 1, min(line_no), NULL) AS anchor_line_no
FROM failed_requests LEFT JOIN matches USING (failure_id)
WHERE phase IN ('info', 'combos', 'prices', 'adj')
GROUP BY failure_id, phase
