SELECT
    drug_id, qty, pharmacy_id,
    max(price) FILTER (type = 'CASH') AS cash_price,
    max(price) FILTER (type = 'COUPON') AS coupon_price,
    max(price) FILTER (type = 'GOLD') AS gold_price,
    first(type ORDER BY price, type) AS best_type,
    (cash_price - coupon_price)::DECIMAL(12, 2) AS coupon_saving,
    coupon_saving::DOUBLE / cash_price::DOUBLE AS saving_share
FROM {{current_offers}}
WHERE type IN ('CASH', 'COUPON', 'GOLD')
GROUP BY drug_id, qty, pharmacy_id
