SELECT
    image_url,
    count(*) AS attempts,
    count(*) FILTER (failed) AS failures,
    max(line_no) AS last_line_no,
    last(error ORDER BY line_no) AS last_error,
    bool_or(NOT failed) AS ever_downloaded
FROM {{download_attempts}}
GROUP BY image_url
HAVING last(failed ORDER BY line_no)
