WITH packs AS (
    SELECT drug_id, qty, min(price) AS price, p.drug_name, generic_status, form, dosage
    FROM {{current_offers}} JOIN {{products}} p USING (drug_id)
    WHERE type = 'COUPON'
    GROUP BY ALL
)
SELECT
    b.drug_id, b.qty, b.price AS brand_price,
    g.drug_id AS generic_drug_id, g.price AS generic_price,
    (b.price - g.price)::DECIMAL(12, 2) AS saving
FROM packs b
JOIN {{last_info_rows}} i ON i.drug_name = b.drug_name
JOIN packs g
    ON lower(g.drug_name) = lower(i.sub_name)
    AND g.form = b.form AND g.dosage = b.dosage AND g.qty = b.qty
WHERE b.generic_status = 'brand' AND g.generic_status = 'generic'
QUALIFY row_number() OVER (PARTITION BY b.drug_id, b.qty ORDER BY g.price, g.drug_id) = 1
