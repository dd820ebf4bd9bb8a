WITH records AS {service_records}, after_first AS (
    SELECT 1 AS run_no, unique_key, DATE '2026-06-01' AS ingest_date, created_at
    FROM records
    WHERE published_at <= TIMESTAMP '2026-06-01 08:00:00'
      AND created_at > TIMESTAMP '2025-10-01' AND created_at <= TIMESTAMP '2026-03-01'
), after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT 2, unique_key, DATE '2026-06-01', created_at
    FROM records
    WHERE greatest(published_at, created_at) <= TIMESTAMP '2026-06-01 08:30:00'
      AND created_at > (SELECT coalesce(date_trunc('second', max(created_at)), TIMESTAMP '2025-10-01') FROM after_first)
)
SELECT * FROM after_second
UNION ALL
SELECT 3, unique_key, DATE '2026-12-15', created_at
FROM records
WHERE greatest(published_at, created_at) <= TIMESTAMP '2026-12-15'
  AND created_at > (SELECT coalesce(date_trunc('second', max(created_at)), TIMESTAMP '2025-10-01') FROM after_second)
