-- Every image URL with the name that it is saved under and the name that the catalog points to.
SELECT DISTINCT
    image_url,
    string_split(image_url, '/')[-1] AS file_name,
    regexp_replace(regexp_extract(image_url, '^[^?#]*'), '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', '')
        .string_split('/')[-1]
        .split_part(';', 1) AS local_name
FROM info_rows
WHERE image_url IS NOT NULL
