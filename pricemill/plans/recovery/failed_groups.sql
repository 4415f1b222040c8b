SELECT
    min(failure_id) AS first_failure_id,
    phase,
    last_success_row IS NOT NULL AS has_anchor,
    count(*) AS request_count,
    list(struct_pack(drug_name, drug_id, qty, pharmacy_id, type) ORDER BY failure_id) AS requests
FROM failed_requests
GROUP BY phase, last_success_row
