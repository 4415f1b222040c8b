SELECT a.*
FROM {{combo_answers}} a
SEMI JOIN info_rows i ON i.drug_name = a.drug_name AND i.drug_id = a.request_drug_id
