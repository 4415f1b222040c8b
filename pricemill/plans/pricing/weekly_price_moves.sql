WITH weekly AS (
    SELECT
        drug_id, qty, pharmacy_id, type,
        date_trunc('week', fetched_at)::DATE AS week_start,
        last(price ORDER BY fetched_at, line_no) AS price
    FROM {{usable_prices}}
    GROUP BY ALL
), moves AS (
    SELECT
        *,
        lag(price) OVER (PARTITION BY drug_id, qty, pharmacy_id, type ORDER BY week_start)
            AS earlier
    FROM weekly
)
SELECT
    week_start, type,
    count(*) AS compared,
    count(*) FILTER (price > earlier) AS raised,
    count(*) FILTER (price < earlier) AS lowered,
    geomean(price::DOUBLE / earlier::DOUBLE) AS mean_ratio
FROM moves
WHERE earlier IS NOT NULL
GROUP BY week_start, type
