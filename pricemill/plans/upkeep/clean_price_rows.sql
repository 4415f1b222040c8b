WITH checked AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(price, '\d{1,9}(\.\d+)?') THEN 'OK'
            WHEN price IS NULL OR price = 'No Price Found' THEN 'NO_PRICE'
            ELSE 'INVALID'
        END AS price_status
    FROM price_rows
)
SELECT
    line_no, drug_id, drug_name, qty, nullif(pharmacy_id, 0) AS pharmacy_id, pharmacy_name, type,
    if(price_status = 'OK', price, NULL)::DECIMAL(12, 2) AS price,
    price_status,
    if(price_status = 'INVALID', checked.price, NULL) AS invalid_text,
    fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM checked
