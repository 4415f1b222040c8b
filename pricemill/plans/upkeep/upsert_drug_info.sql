WITH fresh AS (
    SELECT * FROM {{harvest_drug_info}} WHERE outcome = 'OK'
), compared AS (
    SELECT
        f.*,
        s.line_no IS NULL AS is_new,
        concat_ws(
            ',',
            if(f.drug_id IS DISTINCT FROM s.drug_id, 'drug_id', NULL),
            if(f.drug_class IS DISTINCT FROM s.drug_class, 'drug_class', NULL),
            if(f.sub_name IS DISTINCT FROM s.sub_name, 'sub_name', NULL),
            if(f.schedule IS DISTINCT FROM s.schedule, 'schedule', NULL),
            if(f.description IS DISTINCT FROM s.description, 'description', NULL),
            if(f.image_url IS DISTINCT FROM s.image_url, 'image_url', NULL)
        ) AS differing
    FROM fresh f LEFT JOIN {{last_info_rows}} s USING (drug_name)
)
SELECT
    drug_name, drug_id, drug_class, sub_name, schedule, description, image_url,
    CASE WHEN is_new THEN 'INSERTED' WHEN differing = '' THEN 'UNCHANGED' ELSE 'UPDATED' END
        AS change,
    if(is_new, '', differing) AS changed_columns
FROM compared
UNION ALL
SELECT * EXCLUDE (line_no), 'KEPT', '' FROM {{last_info_rows}} ANTI JOIN fresh USING (drug_name)
