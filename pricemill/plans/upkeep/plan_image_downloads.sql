SELECT
    image_url, file_name, 'results/images/' || file_name AS target_path,
    count(DISTINCT drug_name) AS drug_count
FROM info_rows JOIN {{image_names}} USING (image_url)
GROUP BY image_url, file_name
