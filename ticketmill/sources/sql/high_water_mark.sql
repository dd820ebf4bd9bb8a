WITH records AS (
    SELECT try_cast(regexp_extract(file_path, '^ingest_date=([^/]*)', 1) AS DATE) AS ingest_date,
           try_cast(regexp_extract(record ->> 'created_date', {time_pattern}) AS TIMESTAMP) AS created_at
    FROM {dated_lines}
    WHERE record IS NOT NULL
)
SELECT ingest_date, count(*) AS record_count,
       max(max(created_at) FILTER (created_at::DATE <= ingest_date)) OVER (ORDER BY ingest_date NULLS FIRST)
           AS cursor_after
FROM records
GROUP BY ingest_date
