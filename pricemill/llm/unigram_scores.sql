-- DuckDB has no CRC-32, so it is computed bit by bit. The end token is the empty word.
WITH RECURSIVE checksums (doc_id, step, state) AS (
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, step + 1,
           xor(state >> 1,
               (xor(state, ascii((doc_id::VARCHAR)[step // 8 + 1]) >> (step % 8)) & 1) * 3988292384)
    FROM checksums
    WHERE step < 8 * length(doc_id::VARCHAR)
), tokens AS (
    SELECT doc_id, xor(state, 4294967295) % 7 = 2 AS held_out, unnest(list_append(words, '')) AS token
    FROM {{document_words}} JOIN checksums USING (doc_id)
    WHERE step = 8 * length(doc_id::VARCHAR)
), counts AS (
    SELECT token, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(times), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known, train_tokens,
       sum(log10((coalesce(times, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
