WITH entries AS (FROM {{work_lists}})
SELECT 'info' AS phase, line_no, drug_name, drug_id
FROM info_rows ANTI JOIN drug_names USING (drug_name)
UNION ALL BY NAME
SELECT 'combos' AS phase, line_no, drug_name, drug_id
FROM combo_rows ANTI JOIN (FROM entries WHERE phase = 'combos') USING (drug_name)
UNION ALL BY NAME
SELECT 'prices' AS phase, line_no, drug_name, drug_id, qty, pharmacy_id
FROM price_rows ANTI JOIN (FROM entries WHERE phase = 'prices') USING (drug_name, drug_id, qty)
UNION ALL BY NAME
SELECT 'adj' AS phase, line_no, drug_name, drug_id, qty, pharmacy_id
FROM adj_rows a
ANTI JOIN (FROM entries WHERE phase = 'adj') e
    ON a.drug_name = e.drug_name AND a.drug_id = e.drug_id AND a.qty = e.qty
    AND a.pharmacy_id IS NOT DISTINCT FROM e.pharmacy_id
