SELECT *, count(*) OVER (PARTITION BY slug) AS names_with_slug
FROM (
    SELECT DISTINCT
        drug_name,
        regexp_replace(drug_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            .regexp_replace('[ /]', '-', 'g')
            .regexp_replace('[()]', '', 'g')
            .regexp_replace('-+', '-', 'g')
            .regexp_replace('-$', '') AS slug
    FROM drug_names
    WHERE drug_name IS NOT NULL
)
