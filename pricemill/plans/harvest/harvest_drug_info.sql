SELECT * FROM {{info_answers}} WHERE drug_name IN (SELECT drug_name FROM drug_names)
