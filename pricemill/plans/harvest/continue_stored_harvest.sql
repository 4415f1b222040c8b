WITH given AS (
    FROM {{remaining_work}}
), info AS (
    SELECT drug_name FROM given WHERE phase = 'info'
), combos AS (
    SELECT drug_name, drug_id FROM given WHERE phase = 'combos'
    UNION
    SELECT drug_name, drug_id
    FROM {{info_answers}} SEMI JOIN info USING (drug_name) ANTI JOIN combo_rows USING (drug_name)
    WHERE drug_id IS NOT NULL
), prices AS (
    SELECT drug_name, drug_id, qty FROM given WHERE phase = 'prices'
    UNION
    SELECT a.drug_name, a.drug_id, unnest(qtys)
    FROM {{combo_answers}} a
    JOIN combos c ON c.drug_name = a.drug_name AND c.drug_id = a.request_drug_id
    WHERE a.drug_id IS NOT NULL AND list_count(qtys) = len(qtys)
    EXCEPT
    SELECT drug_name, drug_id, qty FROM price_rows
), adj AS (
    SELECT drug_name, drug_id, qty, pharmacy_id FROM given WHERE phase = 'adj'
    UNION
    SELECT drug_name, drug_id, qty, pharmacy_id
    FROM {{price_answers}} SEMI JOIN prices USING (drug_name, drug_id, qty)
    WHERE type = 'COUPON'
    EXCEPT
    SELECT drug_name, drug_id, qty, pharmacy_id FROM adj_rows
), taken AS (
    SELECT 'info' AS phase, * FROM info
    UNION ALL BY NAME SELECT 'combos' AS phase, * FROM combos
    UNION ALL BY NAME SELECT 'prices' AS phase, * FROM prices
    UNION ALL BY NAME SELECT 'adj' AS phase, * FROM adj
), answered AS (
    SELECT *, if(phase = 'adj' AND pharmacy_id IS NULL, 1, coalesce(row_count, 0)) AS rows_added
    FROM (SELECT *, json_array(phase, drug_name, drug_id, qty, pharmacy_id) AS request FROM taken)
    LEFT JOIN {{tried_requests}} USING (request)
)
SELECT
    phase, drug_name, drug_id, qty, pharmacy_id, rows_added,
    if(rows_added > 0, seq, NULL) AS seq,
    request NOT IN (SELECT json_array(phase, drug_name, drug_id, qty, pharmacy_id) FROM given)
        AS newly_wanted,
    if(phase = 'combos', sum(rows_added) OVER (PARTITION BY phase, drug_name), rows_added) = 0
        AS still_remaining
FROM answered
