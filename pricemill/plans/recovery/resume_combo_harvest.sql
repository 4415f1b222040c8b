SELECT position, batch_no, line_no, drug_name, drug_id
FROM {{work_after_checkpoints}}
WHERE phase = 'combos'
