WITH observed AS (
    SELECT drug_id, qty, pharmacy_id, type, arg_max(r.price, pos) AS price, captured_at, seq
    FROM {{stream_price_rows}} r
    WHERE drug_id IS NOT NULL AND qty IS NOT NULL AND pharmacy_id IS NOT NULL
        AND r.price IS NOT NULL
    GROUP BY ALL
)
SELECT *, lead(price) OVER newest_first AS previous_price
FROM observed
WINDOW newest_first AS (
    PARTITION BY drug_id, qty, pharmacy_id, type ORDER BY captured_at DESC, seq DESC
)
QUALIFY row_number() OVER newest_first = 1
