WITH failures AS (
    SELECT DISTINCT
        seq, phase, session_id,
        regexp_extract(
            line,
            '(?s) - ERROR - Request failed at row (.*?) for Drug: (.*?)\. Error: (.*)',
            ['last_row', 'request', 'error']
        ) AS parts
    FROM run_log
    WHERE line LIKE '% - ERROR - Request failed at row % for Drug: %. Error: %'
), requests AS (
    SELECT
        *,
        regexp_extract(
            parts.request,
            '(?s)^(.*?)'
            || '(?: with ID: (\d+|None)(?:, Qty: (\d+|None), and Pharmacy ID: (\d+|None))?)?$',
            ['name', 'id', 'qty', 'pharmacy']
        ) AS request
    FROM failures
)
SELECT
    seq, phase, session_id,
    request.name AS drug_name,
    TRY_CAST(request.id AS BIGINT) AS drug_id,
    TRY_CAST(request.qty AS INTEGER) AS qty,
    TRY_CAST(request.pharmacy AS BIGINT) AS pharmacy_id,
    nullif(parts.error, '') AS error,
    parts.last_row <> 'None' AS had_success
FROM requests
