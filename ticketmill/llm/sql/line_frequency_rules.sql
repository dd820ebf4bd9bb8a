WITH judged AS (
    SELECT *, has_word AND count(DISTINCT page) OVER (PARTITION BY source, has_word, regexp_replace(
        trim(regexp_replace(lower(line), '[^\p{L}\p{M}\p{N}]+', ' ', 'g')), '[0-9]+', '0', 'g')) > 10 AS cut
    FROM {page_lines}
), pages AS (
    SELECT source, page, page_chars, count_if(cut)::BIGINT AS removed_lines,
           length(coalesce(string_agg(line, chr(10)) FILTER (NOT cut), '')) AS kept_chars,
           count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines
    FROM judged GROUP BY source, page, page_chars
), texts AS (
    SELECT md5(text) AS page, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols
    FROM (SELECT DISTINCT coalesce(text, '') AS text FROM documents)
), runs AS (
    SELECT page, unnest([{'start': start, 'run': array_to_string(words[start : start + 7], ' ')}
                         FOR start IN generate_series(1, len(words) - 7)], recursive := true)
    FROM texts
), repeats AS (
    SELECT page, count(DISTINCT word_no) AS repeated
    FROM (SELECT page, start FROM runs QUALIFY count(*) OVER (PARTITION BY page, run) > 1),
         unnest(range(start, start + 8)) AS covered(word_no)
    GROUP BY page
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols, n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND NOT (removed_lines > 0 AND (kept_chars < 50 OR kept_chars < 0.3::DOUBLE * page_chars)) AS kept,
       removed_lines
FROM documents d
JOIN pages p ON d.source IS NOT DISTINCT FROM p.source AND md5(coalesce(text, '')) = p.page
JOIN texts USING (page) LEFT JOIN repeats USING (page)
