SELECT position, batch_no, line_no, drug_name FROM {{work_after_checkpoints}} WHERE phase = 'info'
