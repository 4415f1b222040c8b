WITH packs AS (
    SELECT DISTINCT drug_name, drug_id, qty FROM {{work_lists}} WHERE phase = 'prices'
), priced AS (
    FROM packs SEMI JOIN price_rows USING (drug_name, drug_id, qty)
), coupons AS (
    SELECT DISTINCT drug_name, drug_id, qty, pharmacy_id
    FROM packs JOIN price_rows USING (drug_name, drug_id, qty)
    WHERE type = 'COUPON' AND pharmacy_id <> 0
), routed AS (
    FROM coupons
    SEMI JOIN (FROM adj_rows WHERE bin IS NOT NULL) USING (drug_name, drug_id, qty, pharmacy_id)
), counted AS (
    SELECT DISTINCT
        drug_name,
        (SELECT count(DISTINCT drug_id) FROM info_rows WHERE drug_name = n.drug_name) AS info_ids,
        (SELECT count(*) FROM packs WHERE drug_name = n.drug_name) AS packs,
        (SELECT count(*) FROM priced WHERE drug_name = n.drug_name) AS priced_packs,
        (SELECT count(*) FROM coupons WHERE drug_name = n.drug_name) AS coupons,
        (SELECT count(*) FROM routed WHERE drug_name = n.drug_name) AS routed_coupons
    FROM drug_names n
    WHERE drug_name IS NOT NULL
)
SELECT
    *,
    CASE 0
        WHEN info_ids THEN 'info'
        WHEN packs THEN 'combos'
        WHEN priced_packs THEN 'prices'
        WHEN routed_coupons THEN 'adj'
    END AS stopped_at
FROM counted
