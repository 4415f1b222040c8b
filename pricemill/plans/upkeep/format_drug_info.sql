SELECT * REPLACE (regexp_replace(description, '<[^>]+>', '', 'g') AS description) FROM info_rows
