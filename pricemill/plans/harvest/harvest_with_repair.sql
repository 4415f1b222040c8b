WITH requests AS (
    SELECT DISTINCT
        phase, drug_name, drug_id, qty, pharmacy_id,
        json_array(phase, drug_name, drug_id, qty, pharmacy_id) AS request
    FROM {{work_lists}}
), attempts AS (
    SELECT r.*, seq, is_answer, row_number() OVER (PARTITION BY request ORDER BY seq) AS attempt
    FROM requests r
    JOIN {{judged_attempts}} a
        ON request = json_array(a.phase, a.drug_name, a.drug_id, a.qty, a.pharmacy_id)
), outcomes AS (
    SELECT
        phase, drug_name, drug_id, qty, pharmacy_id,
        min(seq) FILTER (is_answer AND attempt <= 2) AS early_seq,
        max(seq) FILTER (attempt <= 2) AS retry_seq,
        max(seq) FILTER (is_answer) AS late_seq
    FROM attempts
    GROUP BY ALL
), early_captures AS MATERIALIZED (
    FROM captures WHERE seq IN (SELECT early_seq FROM outcomes)
), first_rows AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY phase ORDER BY seq NULLS FIRST, pos, drug_name, drug_id, qty
        ) AS place,
        count(content) OVER (PARTITION BY phase, content) = 1 AS is_unique
    FROM (
        FROM outcomes
        JOIN (WITH captures AS (FROM early_captures) FROM {{answer_rows}}) ON seq = early_seq
        UNION ALL BY NAME
        SELECT *, 1 AS pos FROM requests WHERE phase = 'adj' AND pharmacy_id IS NULL
    )
), queue AS (
    SELECT o.*, o.retry_seq AS failed_seq, if(is_unique, f.place, NULL) AS place
    FROM outcomes o
    ASOF LEFT JOIN (
        FROM first_rows WHERE seq IS NOT NULL QUALIFY pos = max(pos) OVER (PARTITION BY seq)
    ) f ON o.phase = f.phase AND o.retry_seq > f.seq
    WHERE o.early_seq IS NULL
)
SELECT
    phase,
    row_number() OVER (PARTITION BY phase ORDER BY place NULLS LAST, failed_seq NULLS FIRST, pos)
        AS position,
    drug_name, drug_id, qty, pharmacy_id, seq, pos, failed_seq
FROM (FROM first_rows UNION ALL BY NAME FROM queue JOIN {{answer_rows}} ON seq = late_seq)
