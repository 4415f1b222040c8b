SELECT position, batch_no, line_no, drug_id, drug_name, qty
FROM {{work_after_checkpoints}}
WHERE phase = 'prices'
