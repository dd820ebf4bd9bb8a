SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word
FROM (
    SELECT source, md5(text) AS page, length(text) AS page_chars, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM (SELECT DISTINCT source, coalesce(text, '') AS text FROM documents)
)
