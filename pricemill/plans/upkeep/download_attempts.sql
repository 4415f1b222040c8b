-- The lines of the image log that record an attempt.
WITH messages AS (
    SELECT line_no, regexp_extract(line, '(?s)^.*? - .*? - .*? - (.*)', 1) AS message FROM image_log
)
SELECT
    line_no,
    message[len('Downloaded image from ') + 1:] AS image_url,
    false AS failed,
    NULL AS error
FROM messages
WHERE starts_with(message, 'Downloaded image from ')
UNION ALL
SELECT
    line_no,
    regexp_extract(message, '(?s)downloading (.*?): ', 1),
    true,
    nullif(regexp_extract(message, '(?s): (.*)', 1), '')
FROM messages
WHERE message LIKE 'An error occurred while downloading %: %'
