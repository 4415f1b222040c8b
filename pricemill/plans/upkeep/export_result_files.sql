SELECT 'drug_info' AS folder, count(*) AS record_count FROM info_rows
UNION ALL SELECT 'drug_combos', count(*) FROM combo_rows
UNION ALL SELECT 'drug_prices', count(*) FROM price_rows
UNION ALL SELECT 'drug_adj', count(*) FROM adj_rows
