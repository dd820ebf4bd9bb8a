WITH classified AS (
    SELECT file_path, line_no,
           CASE WHEN is_blank THEN 'blank'
                WHEN record IS NULL THEN 'malformed'
                WHEN try_cast(regexp_extract(record ->> 'unique_key', '^[ \t\n\v\f\r]*([+-]?\d+)[ \t\n\v\f\r]*$', 1)
                              AS BIGINT) IS NULL THEN 'bad_key'
                ELSE 'good' END AS class
    FROM {dated_lines}
)
SELECT file_path, count(*) AS line_count, count(*) FILTER (class = 'blank') AS blank_count,
       count(*) FILTER (class = 'malformed') AS malformed_count, count(*) FILTER (class = 'bad_key') AS bad_key_count,
       count(*) FILTER (class = 'good') AS good_count,
       min(line_no) FILTER (class IN ('malformed', 'bad_key')) AS first_bad_line
FROM classified
GROUP BY file_path
