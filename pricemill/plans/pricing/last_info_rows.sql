-- The last stored info row of each name.
SELECT *
FROM info_rows
WHERE drug_name IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY drug_name)
