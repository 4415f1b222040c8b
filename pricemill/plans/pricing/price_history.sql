WITH observed AS (
    SELECT drug_id, qty, pharmacy_id, type, fetched_at, arg_max(price, line_no) AS price
    FROM {{usable_prices}}
    GROUP BY ALL
), marked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY drug_id, qty, pharmacy_id, type ORDER BY fetched_at)
        - row_number() OVER (
            PARTITION BY drug_id, qty, pharmacy_id, type, price ORDER BY fetched_at
        ) AS run
    FROM observed
)
SELECT
    drug_id, qty, pharmacy_id, type,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER series AS valid_to,
    price,
    lag(price) OVER series AS previous_price,
    count(*) AS observations
FROM marked
GROUP BY drug_id, qty, pharmacy_id, type, price, run
WINDOW series AS (PARTITION BY drug_id, qty, pharmacy_id, type ORDER BY min(fetched_at))
