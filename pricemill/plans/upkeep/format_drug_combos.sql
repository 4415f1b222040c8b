WITH valid AS (
    SELECT *, if(len(list) > 0, list, [NULL]) AS listed
    FROM {{quantity_lists}}
    WHERE qtys IS NULL OR list IS NOT NULL
)
SELECT
    line_no, generate_subscripts(listed, 1)::INTEGER AS pos,
    drug_id, drug_name, generic_status, form, dosage, unnest(listed) AS qty
FROM valid
