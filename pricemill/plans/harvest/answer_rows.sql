-- The rows of the newest answers of all phases, with their `content` if they can be an anchor.
SELECT
    seq, 1 AS pos,
    json_array(drug_name, drug_id, drug_class, sub_name, schedule, description, image_url)::VARCHAR
        AS content
FROM {{info_answers}}
WHERE outcome = 'OK'
UNION ALL
SELECT seq, pos, json_array(drug_id, drug_name, generic_status, form, dosage, qtys)::VARCHAR
FROM {{combo_answers}}
UNION ALL
SELECT seq, pos, CASE WHEN pharmacy_id <> 0 THEN
    json_array(drug_id, drug_name, qty, pharmacy_id, pharmacy_name, type, price::VARCHAR)::VARCHAR
END
FROM {{price_answers}}
UNION ALL
SELECT seq, 1, CASE WHEN pharmacy_id <> 0 THEN
    json_array(drug_name, drug_id, qty, pharmacy_id, group_id, bin, pcn)::VARCHAR
END
FROM {{adj_answers}}
