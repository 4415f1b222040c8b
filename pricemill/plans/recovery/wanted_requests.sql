-- Every distinct request on a work list, and whether its phase has stored a row for it.
WITH stored AS (
    SELECT 'info' AS phase, drug_name FROM info_rows
    UNION BY NAME SELECT 'combos' AS phase, drug_name FROM combo_rows
    UNION BY NAME SELECT 'prices' AS phase, drug_name, drug_id, qty FROM price_rows
    UNION BY NAME SELECT 'adj' AS phase, drug_name, drug_id, qty, pharmacy_id FROM adj_rows
)
SELECT DISTINCT
    w.phase, w.drug_name, w.drug_id, w.qty, w.pharmacy_id, s.phase IS NOT NULL AS is_done
FROM {{work_lists}} w
LEFT JOIN stored s
    ON w.phase = s.phase
    AND w.drug_name = s.drug_name
    AND if(w.phase = 'combos', NULL, w.drug_id) IS NOT DISTINCT FROM s.drug_id
    AND w.qty IS NOT DISTINCT FROM s.qty
    AND w.pharmacy_id IS NOT DISTINCT FROM s.pharmacy_id
