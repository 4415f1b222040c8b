WITH coupons AS (
    SELECT *, (price * 100)::BIGINT / (100 * qty::BIGINT) AS unit_price
    FROM {{current_offers}}
    WHERE type = 'COUPON' AND qty > 0
)
SELECT
    drug_id, qty, pharmacy_id, price, unit_price,
    count(DISTINCT qty) OVER product AS pack_sizes,
    first(unit_price) OVER (product ORDER BY qty, price) AS smallest_pack_unit_price
FROM coupons
WINDOW product AS (PARTITION BY drug_id)
QUALIFY 1 = row_number() OVER (
    product ORDER BY ((price * 100)::HUGEINT << 64) // qty, qty, pharmacy_id
)
