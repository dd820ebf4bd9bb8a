WITH counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source) AS host_pages,
           count(DISTINCT page) OVER (PARTITION BY source, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))) AS line_pages
    FROM {page_lines}
), judged AS (
    SELECT *, has_word AND line_pages >= 5 AND line_pages / host_pages > 0.01 AS cut FROM counted
), pages AS (
    SELECT source, page, count_if(cut)::BIGINT AS removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT cut), '') AS kept
    FROM judged GROUP BY ALL
)
SELECT doc_id, d.source, removed_lines, length(coalesce(text, '')) - length(kept) AS removed_chars,
       CASE WHEN text IS NOT NULL THEN kept END AS clean_text
FROM documents d JOIN pages p ON d.source IS NOT DISTINCT FROM p.source AND md5(coalesce(text, '')) = page
