WITH lines AS (
    SELECT
        *,
        line_time IS NOT NULL AND regexp_matches(line, '^.{23} - [A-Z]+ - ') AS is_parsed,
        if(is_parsed, regexp_extract(line, '(?s) - [A-Z]+ - (.*)', 1), line) AS message,
        is_parsed AND starts_with(message, 'Request parameters: ') AS logs_request
    FROM {{timed_lines}}
)
SELECT
    l.seq, l.phase, l.session_id,
    if(is_parsed, line_time, NULL) AS logged_at,
    if(is_parsed, split_part(line, ' - ', 2), NULL) AS level,
    CASE
        WHEN NOT is_parsed THEN 'UNPARSED'
        WHEN r.seq IS NOT NULL THEN 'REQUEST'
        WHEN logs_request THEN 'BROKEN_REQUEST'
        WHEN starts_with(message, 'Request failed at row ') THEN 'FAILURE'
        WHEN message = 'Scraping process completed.' THEN 'COMPLETED'
        ELSE 'OTHER'
    END AS kind,
    message, drug_name, drug_id, qty, pharmacy_id, type
FROM lines l LEFT JOIN {{logged_requests}} r ON r.seq = if(logs_request, l.seq, NULL)
