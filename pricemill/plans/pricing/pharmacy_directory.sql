SELECT
    pharmacy_id,
    last(r.pharmacy_name ORDER BY fetched_at, line_no) FILTER (r.pharmacy_name IS NOT NULL)
        AS pharmacy_name,
    count(DISTINCT r.pharmacy_name) AS name_count,
    count(DISTINCT (drug_id, qty)) FILTER (drug_id IS NOT NULL AND qty IS NOT NULL) AS pack_count,
    bool_or(type = 'GOLD') AS has_gold,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM {{clean_price_rows}} r
WHERE pharmacy_id IS NOT NULL
GROUP BY pharmacy_id
