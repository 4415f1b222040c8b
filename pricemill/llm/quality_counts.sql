WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           string_split(whole, chr(10)) AS all_lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
         range(3) AS steps (step)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (SELECT *, [line FOR line IN all_lines IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines FROM texts)
LEFT JOIN repeats USING (doc_id)
