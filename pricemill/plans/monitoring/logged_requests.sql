-- The log lines with a JSON object after "Request parameters: ", and the request in it.
WITH objects AS (
    SELECT DISTINCT
        seq, phase, session_id,
        TRY_CAST(regexp_extract(line, '(?s)Request parameters: (.*)', 1) AS JSON) AS fields
    FROM run_log
)
SELECT
    seq, phase, session_id,
    if(json_type(fields, '$.drug_name') = 'VARCHAR', fields ->> '$.drug_name', NULL) AS drug_name,
    TRY_CAST(regexp_extract(json_extract(fields, '$.drug_id'), '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
        AS drug_id,
    TRY_CAST(regexp_extract(json_extract(fields, '$.qty'), '^(-?\d+)(\.0+)?$', 1) AS INTEGER)
        AS qty,
    TRY_CAST(regexp_extract(json_extract(fields, '$.pharmacy_id'), '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
        AS pharmacy_id,
    if(json_type(fields, '$.type') = 'VARCHAR', fields ->> '$.type', NULL) AS type
FROM objects
WHERE json_type(fields) = 'OBJECT'
