WITH compared AS (
    SELECT
        *,
        (price * 100)::BIGINT AS cents,
        median((price * 100)::BIGINT) OVER rivals AS median_cents,
        count(*) OVER rivals AS pharmacy_count
    FROM {{current_offers}}
    WINDOW rivals AS (PARTITION BY drug_id, qty, type)
)
SELECT
    drug_id, qty, pharmacy_id, type, line_no, price, median_cents / 100 AS median_price,
    pharmacy_count, if(cents > median_cents, 'HIGH', 'LOW') AS direction
FROM compared
WHERE pharmacy_count >= 3 AND (cents > 5 * median_cents OR 5 * cents < median_cents)
