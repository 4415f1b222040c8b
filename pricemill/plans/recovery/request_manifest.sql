SELECT
    phase,
    row_number() OVER (PARTITION BY phase ORDER BY drug_name, drug_id, qty, pharmacy_id)
        AS position,
    (position + 99) // 100 AS batch_no,
    drug_name,
    CASE phase WHEN 'info' THEN slug WHEN 'prices' THEN drug_name END AS var_drug,
    drug_id AS var_drug_id,
    if(phase = 'combos', 30, qty) AS var_quantity,
    if(phase = 'combos', 3, pharmacy_id) AS var_pharmacy_id
FROM {{remaining_work}} LEFT JOIN {{drug_slugs}} USING (drug_name)
WHERE phase <> 'adj' OR pharmacy_id IS NOT NULL
