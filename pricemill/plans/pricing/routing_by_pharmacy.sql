SELECT
    pharmacy_id, group_id, bin, pcn,
    count(*) AS pack_count,
    count(*) / sum(count(*)) OVER pharmacy AS share,
    row_number() OVER (
        pharmacy ORDER BY count(*) DESC, group_id NULLS LAST, bin NULLS LAST, pcn NULLS LAST
    ) = 1 AS is_main,
    coalesce(regexp_full_match(bin, '\d{6}'), false) AS bin_valid
FROM {{current_routes}}
WHERE coalesce(group_id, bin, pcn) IS NOT NULL
GROUP BY pharmacy_id, group_id, bin, pcn
WINDOW pharmacy AS (PARTITION BY pharmacy_id)
