WITH fresh AS (
    SELECT * REPLACE (nullif(pharmacy_id, 0) AS pharmacy_id), 'fresh' AS origin
    FROM {{harvest_prices}}
), kept AS (
    SELECT *, line_no AS pos, 'stored' AS origin
    FROM {{clean_price_rows}} ANTI JOIN fresh USING (drug_id, drug_name, qty)
    WHERE drug_id IS NOT NULL AND drug_name IS NOT NULL AND qty IS NOT NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY drug_id, drug_name, qty)
)
SELECT drug_id, drug_name, qty, pharmacy_id, type, pharmacy_name, price, origin
FROM (FROM fresh UNION ALL BY NAME FROM kept)
QUALIFY pos = max(pos) OVER (PARTITION BY drug_id, drug_name, qty, pharmacy_id, type)
