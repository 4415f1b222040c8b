-- The last stored adj row of each pack and real pharmacy.
SELECT drug_id, qty, pharmacy_id, group_id, bin, pcn
FROM adj_rows
WHERE drug_id IS NOT NULL AND qty IS NOT NULL AND pharmacy_id <> 0
QUALIFY line_no = max(line_no) OVER (PARTITION BY drug_id, qty, pharmacy_id)
