WITH answers AS (
    SELECT
        seq, captured_at, drug_id, drug_name, qty,
        doc ->> '$.data.apiV4Prices.results[*]' AS results
    FROM {{distinct_attempts}}
    WHERE phase = 'prices' AND (doc ->> '$.data.apiV4Prices') IS NOT NULL
), pharmacies AS (
    SELECT seq, unnest(results) AS result, generate_subscripts(results, 1) AS result_no FROM answers
), entries AS (
    SELECT
        seq, result_no,
        result ->> '$.pharmacy' AS pharmacy,
        unnest(result ->> '$.prices[*]') AS entry,
        generate_subscripts(result ->> '$.prices[*]', 1) AS entry_no
    FROM pharmacies
), listed AS (
    SELECT
        seq,
        (row_number() OVER (PARTITION BY seq ORDER BY result_no, entry_no))::INTEGER AS pos,
        (pharmacy ->> '$.id')::BIGINT AS pharmacy_id,
        pharmacy ->> '$.name' AS pharmacy_name,
        entry ->> '$.type' AS type,
        TRY_CAST(entry ->> '$.price' AS DECIMAL(12, 2)) AS price
    FROM entries
    WHERE pharmacy IS NOT NULL AND type IN ('COUPON', 'CASH', 'GOLD')
    UNION ALL BY NAME
    SELECT seq, 1 AS pos, 'COUPON' AS type FROM answers WHERE len(results) = 0
)
SELECT seq, pos, captured_at, drug_id, drug_name, qty, pharmacy_id, pharmacy_name, type, price
FROM answers JOIN listed USING (seq)
