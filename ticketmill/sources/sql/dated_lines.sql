-- The lines in dated folders, with "record" set if the line is a JSON object.
SELECT *, regexp_full_match(line_text, '[ \t\n\v\f\r]*') AS is_blank,
       CASE WHEN json_type(try_cast(line_text AS JSON)) = 'OBJECT' THEN line_text::JSON END AS record
FROM landing_lines
WHERE starts_with(file_path, 'ingest_date=')
