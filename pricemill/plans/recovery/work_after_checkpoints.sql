-- The entries of every work list that follow the phase's checkpoint, numbered and batched.
WITH last_rows AS (
    (SELECT 'info' AS phase, drug_name FROM info_rows ORDER BY line_no DESC LIMIT 1)
    UNION ALL BY NAME
    (SELECT 'combos' AS phase, drug_name FROM combo_rows ORDER BY line_no DESC LIMIT 1)
    UNION ALL BY NAME
    (
        SELECT 'prices' AS phase, drug_name, drug_id, qty
        FROM price_rows ORDER BY line_no DESC LIMIT 1
    )
    UNION ALL BY NAME
    (
        SELECT 'adj' AS phase, drug_name, drug_id, qty, pharmacy_id
        FROM adj_rows ORDER BY line_no DESC LIMIT 1
    )
), logged AS (
    SELECT phase, drug_name, drug_id, qty, pharmacy_id
    FROM {{session_checkpoints}}
    QUALIFY session_id = max(session_id) OVER (PARTITION BY phase) AND checkpoint_seq IS NOT NULL
), checkpoints AS (
    FROM logged UNION ALL BY NAME FROM last_rows ANTI JOIN logged USING (phase)
), entries AS (
    SELECT *, row_number() OVER (PARTITION BY phase ORDER BY line_no, pos) AS place
    FROM {{work_lists}}
), stops AS (
    SELECT phase, if(phase IN ('info', 'combos'), min(place), max(place)) AS stop
    FROM entries e JOIN checkpoints c USING (phase, drug_name)
    WHERE phase IN ('info', 'combos')
        OR (
            e.drug_id = c.drug_id AND e.qty = c.qty
            AND (phase = 'prices' OR e.pharmacy_id IS NOT DISTINCT FROM c.pharmacy_id)
        )
    GROUP BY phase
)
SELECT
    *,
    row_number() OVER (PARTITION BY phase ORDER BY place) AS position,
    (position + 99) // 100 AS batch_no
FROM entries LEFT JOIN stops USING (phase)
WHERE place > stop OR phase NOT IN (SELECT phase FROM last_rows)
