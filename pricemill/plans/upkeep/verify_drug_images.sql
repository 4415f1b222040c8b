WITH attempts AS (
    FROM {{download_attempts}}
), saved AS (
    SELECT string_split(image_url, '/')[-1] AS local_name, arg_max(image_url, line_no) AS held_url
    FROM attempts
    WHERE NOT failed AND local_name <> ''
    GROUP BY local_name
), drugs AS (
    SELECT drug_name, image_url
    FROM info_rows
    WHERE drug_name IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY drug_name)
)
SELECT drug_name, image_url, '/images/' || local_name AS local_path, held_url,
    CASE
        WHEN image_url IS NULL THEN 'NO_IMAGE'
        WHEN held_url = image_url THEN 'OK'
        WHEN held_url IS NOT NULL THEN 'OTHER_IMAGE'
        WHEN image_url IN (SELECT image_url FROM attempts WHERE NOT failed) THEN 'MISPLACED'
        WHEN image_url IN (SELECT image_url FROM attempts) THEN 'FAILED'
        ELSE 'NOT_TRIED'
    END AS verdict
FROM drugs LEFT JOIN {{image_names}} USING (image_url) LEFT JOIN saved USING (local_name)
