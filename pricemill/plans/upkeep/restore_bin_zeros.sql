SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(bin, '\d{1,5}') AND lpad(bin, 6, '0') IN (SELECT bin FROM adj_rows)
            THEN lpad(bin, 6, '0')
        ELSE bin
    END AS bin
)
FROM adj_rows
