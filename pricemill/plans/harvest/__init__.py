"""Transform captured pages and responses into result rows: names, info, combos, prices, adj."""
