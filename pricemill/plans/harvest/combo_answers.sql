-- The rows of the newest answer to every combos request, listed or not.
WITH answers AS (
    SELECT
        drug_name,
        drug_id AS request_drug_id,
        seq,
        doc ->> '$.data.coupon._analytics.drug_detail.display' AS display,
        TRY_CAST(doc ->> '$.data.coupon._analytics.drug_detail.drug_equivalents' AS JSON) AS drugs
    FROM {{distinct_attempts}}
    WHERE phase = 'combos' AND (doc ->> '$.data') IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY drug_name, drug_id)
), entries AS (
    SELECT
        *,
        lower(unnest(json_keys(drugs))) AS name,
        unnest(drugs ->> '$.*') AS entry,
        generate_subscripts(json_keys(drugs), 1) AS written
    FROM answers
), last_written AS (
    SELECT * FROM entries QUALIFY written = max(written) OVER (PARTITION BY seq, name)
), own AS (
    SELECT *
    FROM last_written
    WHERE entry IS NOT NULL AND name IN (lower(drug_name), lower(display))
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY name = lower(drug_name) DESC) = 1
), listed_forms AS (
    SELECT
        *,
        unnest(entry ->> '$.form_sort[*]') AS form,
        generate_subscripts(entry ->> '$.form_sort[*]', 1) AS form_no
    FROM own
), forms AS (
    SELECT
        seq,
        unnest(json_keys(entry, '$.forms')) AS form,
        json_extract(unnest(entry ->> '$.forms.*'), '$.dosages') AS dosages
    FROM own
), combos AS (
    SELECT
        *,
        unnest(json_keys(dosages)) AS dosage,
        unnest(dosages ->> '$.*') AS product,
        generate_subscripts(json_keys(dosages), 1) AS dosage_no
    FROM listed_forms JOIN forms USING (seq, form)
)
SELECT
    drug_name,
    request_drug_id,
    (row_number() OVER (PARTITION BY seq ORDER BY form_no, dosage_no))::INTEGER AS pos,
    (product ->> '$.drug_id')::BIGINT AS drug_id,
    entry ->> '$.generic' AS generic_status,
    form,
    dosage,
    (product ->> '$.quantities')::JSON::INTEGER[] AS qtys,
    seq
FROM combos
