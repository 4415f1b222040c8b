-- The stored combos, with `qtys` as a list where it is a JSON list of 32-bit integers.
SELECT * EXCLUDE (numbers), CASE WHEN list_count(numbers) = len(numbers) THEN numbers END AS list
FROM (
    SELECT
        *,
        CASE WHEN
            regexp_full_match(qtys, '\s*\[\s*(-?(0|[1-9]\d*)\s*(,\s*-?(0|[1-9]\d*)\s*)*)?\]\s*')
        THEN TRY_CAST(regexp_extract_all(qtys, '-?\d+') AS INTEGER[])
        END AS numbers
    FROM combo_rows
)
