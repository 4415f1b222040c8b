-- The last stored combos row of each product.
SELECT *
FROM combo_rows
WHERE drug_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY drug_id)
