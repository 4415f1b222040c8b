WITH stored AS (
    SELECT 'info_rows' AS table_name, * FROM info_rows
    UNION ALL BY NAME SELECT 'combo_rows' AS table_name, * FROM combo_rows
    UNION ALL BY NAME SELECT 'price_rows' AS table_name, * FROM price_rows
    UNION ALL BY NAME SELECT 'adj_rows' AS table_name, * FROM adj_rows
)
SELECT
    table_name, list_max(lines) AS line_no, list_min(lines) AS first_line_no, len(lines) AS copies
FROM (SELECT * EXCLUDE (line_no), list(line_no) AS lines FROM stored GROUP BY ALL)
