SELECT *
FROM {{price_answers}}
SEMI JOIN (SELECT * FROM {{work_lists}} WHERE phase = 'prices') USING (drug_name, drug_id, qty)
