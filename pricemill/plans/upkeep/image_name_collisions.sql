SELECT
    *,
    count(*) OVER (PARTITION BY file_name) AS urls_with_file_name,
    count(*) OVER (PARTITION BY local_name) AS urls_with_local_name
FROM {{image_names}}
QUALIFY urls_with_file_name > 1 OR urls_with_local_name > 1 OR file_name <> local_name
