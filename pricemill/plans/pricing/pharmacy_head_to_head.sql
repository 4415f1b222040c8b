WITH coupons AS (FROM {{current_offers}} WHERE type = 'COUPON')
SELECT
    a.pharmacy_id AS pharmacy_a,
    b.pharmacy_id AS pharmacy_b,
    count(*) AS shared_packs,
    count(*) FILTER (a.price < b.price) AS a_cheaper,
    count(*) FILTER (b.price < a.price) AS b_cheaper,
    sum(a.price - b.price)::DECIMAL(22, 2) AS total_difference
FROM coupons a JOIN coupons b USING (drug_id, qty)
WHERE a.pharmacy_id < b.pharmacy_id
GROUP BY ALL
