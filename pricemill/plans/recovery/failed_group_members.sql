SELECT
    min(failure_id) OVER queue AS first_failure_id,
    row_number() OVER queue AS place,
    failure_id, phase, drug_name, drug_id, qty, pharmacy_id, type
FROM failed_requests
WINDOW queue AS (PARTITION BY phase, last_success_row ORDER BY failure_id)
