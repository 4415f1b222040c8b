SELECT info_rows.* REPLACE ('/images/' || local_name AS image_url)
FROM info_rows LEFT JOIN {{image_names}} USING (image_url)
