SELECT
    o.drug_id, qty, pharmacy_id, type, price, pharmacy_name, fetched_at,
    p.drug_name, generic_status, form, dosage, drug_class, schedule
FROM {{current_offers}} o
LEFT JOIN {{products}} p ON p.drug_id = o.drug_id
LEFT JOIN {{last_info_rows}} i ON i.drug_name = p.drug_name
