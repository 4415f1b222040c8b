SELECT s.* EXCLUDE (list)
FROM {{quantity_lists}} s
ANTI JOIN {{harvest_drug_combos}} f
    ON (s.drug_id, s.drug_name, s.generic_status, s.form, s.dosage, s.list, s.qtys IS NULL)
    IS NOT DISTINCT FROM
    (f.drug_id, f.drug_name, f.generic_status, f.form, f.dosage, f.qtys, f.qtys IS NULL)
