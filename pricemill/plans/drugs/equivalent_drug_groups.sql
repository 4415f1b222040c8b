WITH RECURSIVE names AS (
    SELECT
        seq,
        lower(unnest(json_keys(
            TRY_CAST(doc ->> '$.data.coupon._analytics.drug_detail.drug_equivalents' AS JSON)
        ))) AS name
    FROM {{distinct_attempts}}
    WHERE phase = 'combos'
), links AS (
    SELECT DISTINCT a.name, b.name AS other FROM names a JOIN names b USING (seq)
), closure(name, other) AS (
    FROM links
    UNION
    SELECT closure.name, links.other FROM closure JOIN links ON links.name = closure.other
)
SELECT name, min(other) AS group_name, count(*) AS group_size FROM closure GROUP BY name
