-- What a refresh does to each unit, once `drug_names` has the newly listed names.
WITH withdrawn AS (
    SELECT a.drug_name
    FROM {{harvest_drug_info}} a JOIN {{distinct_attempts}} USING (seq)
    WHERE outcome = 'ERROR'
        AND (doc ->> '$.data') IS NOT NULL AND (doc ->> '$.data.drugConcept') IS NULL
), fresh_info AS (
    FROM {{harvest_drug_info}} WHERE outcome = 'OK'
), drugs AS (
    SELECT drug_name, drug_id FROM fresh_info WHERE drug_id IS NOT NULL
    UNION
    SELECT drug_name, drug_id
    FROM info_rows
    SEMI JOIN drug_names USING (drug_name)
    ANTI JOIN withdrawn USING (drug_name)
    ANTI JOIN fresh_info USING (drug_name)
    WHERE drug_id IS NOT NULL
), fresh_combos AS (
    FROM {{combo_answers}} a
    SEMI JOIN drugs d ON d.drug_name = a.drug_name AND d.drug_id = a.request_drug_id
), packs AS (
    SELECT drug_name, drug_id, unnest(qtys) AS qty
    FROM fresh_combos
    WHERE drug_id IS NOT NULL AND list_count(qtys) = len(qtys)
    UNION
    SELECT drug_name, drug_id, qty
    FROM {{work_lists}} SEMI JOIN drugs USING (drug_name) ANTI JOIN fresh_combos USING (drug_name)
    WHERE phase = 'prices'
), fresh_prices AS (
    FROM {{price_answers}} SEMI JOIN packs USING (drug_name, drug_id, qty)
), coupons AS (
    SELECT drug_name, drug_id, qty, pharmacy_id FROM fresh_prices WHERE type = 'COUPON'
    UNION
    SELECT drug_name, drug_id, qty, pharmacy_id
    FROM price_rows
    SEMI JOIN packs USING (drug_name, drug_id, qty)
    ANTI JOIN fresh_prices USING (drug_name, drug_id, qty)
    WHERE type = 'COUPON'
), facts AS (
    SELECT 'info' AS phase, 'wanted' AS fact, drug_name FROM drug_names WHERE drug_name IS NOT NULL
    UNION ALL SELECT 'info', 'withdrawn', drug_name FROM withdrawn
    UNION ALL SELECT 'info', 'stored', drug_name FROM info_rows
    UNION ALL SELECT 'info', 'fresh', drug_name FROM fresh_info
    UNION ALL SELECT 'combos', 'wanted', drug_name FROM drugs
    UNION ALL SELECT 'combos', 'stored', drug_name FROM combo_rows
    UNION ALL SELECT 'combos', 'fresh', drug_name FROM fresh_combos
    UNION ALL BY NAME (
        SELECT 'prices' AS phase, 'wanted' AS fact, drug_name, drug_id, qty FROM packs
        UNION ALL SELECT 'prices', 'stored', drug_name, drug_id, qty FROM price_rows
        UNION ALL SELECT 'prices', 'fresh', drug_name, drug_id, qty FROM fresh_prices
    )
    UNION ALL BY NAME (
        SELECT 'adj' AS phase, 'wanted' AS fact, * FROM coupons
        UNION ALL SELECT 'adj', 'stored', drug_name, drug_id, qty, pharmacy_id FROM adj_rows
        UNION ALL SELECT 'adj', 'fresh', * FROM coupons WHERE pharmacy_id IS NULL
        UNION ALL
        SELECT 'adj', 'fresh', *
        FROM coupons SEMI JOIN {{adj_answers}} USING (drug_name, drug_id, qty, pharmacy_id)
    )
)
SELECT phase, drug_name, drug_id, qty, pharmacy_id,
    CASE
        WHEN NOT bool_or(fact = 'wanted') OR bool_or(fact = 'withdrawn') THEN 'RETIRED'
        WHEN bool_or(fact = 'fresh') THEN 'FRESH'
        WHEN bool_or(fact = 'stored') THEN 'KEPT'
        ELSE 'MISSING'
    END AS action,
    count(*) FILTER (fact = 'stored') AS rows_before,
    CASE action
        WHEN 'FRESH' THEN count(*) FILTER (fact = 'fresh') WHEN 'KEPT' THEN rows_before ELSE 0
    END AS rows_after
FROM facts
GROUP BY phase, drug_name, drug_id, qty, pharmacy_id
