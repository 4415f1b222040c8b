-- Each attempt once, with its body as `doc` if it succeeded.
SELECT
    * REPLACE (captured_at AT TIME ZONE 'UTC' AS captured_at),
    CASE WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
        THEN body::JSON
    END AS doc,
    doc IS NOT NULL AS succeeded
FROM (SELECT DISTINCT * FROM captures)
