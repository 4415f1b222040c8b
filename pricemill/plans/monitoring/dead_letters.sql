SELECT
    f.seq, f.phase, f.session_id, f.drug_name, f.drug_id, f.qty, f.pharmacy_id, f.type, f.status,
    f.error,
    s.seq AS last_success_seq,
    s.drug_name AS last_drug_name,
    s.drug_id AS last_drug_id,
    s.qty AS last_qty,
    s.pharmacy_id AS last_pharmacy_id
FROM (SELECT * FROM {{distinct_attempts}} WHERE NOT succeeded) f
ASOF LEFT JOIN (SELECT * FROM {{distinct_attempts}} WHERE succeeded) s
    ON f.phase = s.phase AND f.session_id = s.session_id AND f.seq > s.seq
