SELECT
    drug_id, qty, type,
    (row_number() OVER (rivals ORDER BY price, pharmacy_id))::INTEGER AS place,
    pharmacy_id, pharmacy_name, price,
    count(*) OVER rivals AS pharmacy_count,
    (max(price) OVER rivals - price)::DECIMAL(12, 2) AS saving
FROM {{current_offers}}
WINDOW rivals AS (PARTITION BY drug_id, qty, type)
QUALIFY place <= 3
