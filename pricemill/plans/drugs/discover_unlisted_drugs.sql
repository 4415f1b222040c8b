WITH RECURSIVE links AS (
    SELECT DISTINCT
        drug_name AS source, unnest(doc ->> '$.data.drugConcept.similar_drugs[*].name') AS target
    FROM {{distinct_attempts}}
    WHERE phase = 'info'
), reached(drug_name, hops, found_via) USING KEY (drug_name) AS (
    SELECT DISTINCT drug_name, 0, NULL::VARCHAR FROM drug_names WHERE drug_name IS NOT NULL
    UNION ALL
    SELECT target, min(hops) + 1, min(source)
    FROM reached JOIN links ON source = drug_name
    WHERE target NOT IN (SELECT drug_name FROM recurring.reached)
    GROUP BY target
)
SELECT * FROM reached WHERE hops > 0
