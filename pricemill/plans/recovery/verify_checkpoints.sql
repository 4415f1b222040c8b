SELECT
    phase, session_id, checkpoint_seq,
    EXISTS (
        FROM {{work_lists}} w
        WHERE w.phase = c.phase
            AND w.drug_name = c.drug_name
            AND (c.phase = 'info' OR w.drug_id = c.drug_id)
            AND (c.phase IN ('info', 'combos') OR w.qty = c.qty)
            AND (c.phase <> 'adj' OR w.pharmacy_id IS NOT DISTINCT FROM c.pharmacy_id)
    ) AS found
FROM {{session_checkpoints}} c
WHERE checkpoint_seq IS NOT NULL AND phase IN ('info', 'combos', 'prices', 'adj')
