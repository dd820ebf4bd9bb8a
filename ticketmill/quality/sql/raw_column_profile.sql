WITH fields AS (SELECT * EXCLUDE (_ingested_at, _source_file) FROM bronze_complaints), cells AS (
    SELECT column_name, value, value IS NULL AS is_null,
           regexp_replace(trim(value, ' '), '[ \t\n\v\f\r]+', ' ', 'g') AS tidied
    FROM fields UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) FILTER (is_null) AS null_count,
       count(*) FILTER (lower(tidied) IN ('', 'n/a', 'unspecified', 'unknown')) AS placeholder_count,
       count(*) FILTER (tidied <> value) AS untidy_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INTEGER AS max_length
FROM (DESCRIBE SELECT * EXCLUDE (_ingested_at, _source_file) FROM bronze_complaints) LEFT JOIN cells USING (column_name)
GROUP BY column_name
