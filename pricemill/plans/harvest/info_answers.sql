-- The newest answer to every info request, listed or not.
WITH bodies AS (
    SELECT
        drug_name,
        seq,
        coalesce(json_array_length(doc, '$.errors'), 0) > 0 AS has_errors,
        doc ->> '$.errors[0].message' AS err_msg,
        CASE WHEN NOT has_errors THEN doc -> '$.data.drugConcept' END AS concept,
        (concept ->> '$.selected_index')::BIGINT AS selected,
        CASE WHEN selected >= 0 THEN (concept ->> '$.choices[*]')[selected + 1] END AS choice
    FROM {{distinct_attempts}}
    WHERE phase = 'info'
)
SELECT
    drug_name,
    (choice ->> '$.id')::BIGINT AS drug_id,
    concept ->> '$.drug_class.name' AS drug_class,
    concept ->> '$.subtitles.words[0].label' AS sub_name,
    (choice ->> '$.schedule')::INTEGER AS schedule,
    concept ->> '$.description' AS description,
    CASE WHEN (choice ->> '$.display_info.has_images') = 'true'
        THEN choice ->> '$.image_transparent.src'
    END AS image_url,
    if(has_errors, 'ERROR', 'OK') AS outcome,
    err_msg,
    seq
FROM bodies
WHERE has_errors OR choice IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY drug_name)
