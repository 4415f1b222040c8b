WITH coupons AS (
    FROM {{current_offers}} WHERE type = 'COUPON'
), cards AS (
    SELECT drug_id, qty, pharmacy_id, price, group_id, bin, pcn
    FROM coupons JOIN {{current_routes}} USING (drug_id, qty, pharmacy_id)
    WHERE group_id IS NOT NULL AND bin IS NOT NULL AND pcn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY drug_id, qty ORDER BY price, pharmacy_id) = 1
)
SELECT
    *,
    (SELECT count(*) FROM coupons WHERE drug_id = c.drug_id AND qty = c.qty AND price < c.price)
        AS cheaper_unrouted
FROM cards c
