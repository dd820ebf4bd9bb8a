WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT side, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size, array_to_string(words[start : start + 9], ' ') AS phrase
    FROM split, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)
    WHERE side = 'item' AND len(words) > 0
), phrases AS (
    SELECT row_no, size, unnest([{'start': start, 'phrase': array_to_string(words[start : start + size - 1], ' ')}
                                 FOR start IN generate_series(1, len(words) - size + 1)], recursive := true)
    FROM split, (SELECT DISTINCT size FROM windows) WHERE side = 'document'
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (SELECT row_no, item_id, unnest(range(start, start + size)) AS word_no FROM phrases JOIN windows USING (phrase, size))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE side = 'document'
