SELECT *, date_trunc('day', created_at - INTERVAL 1 MICROSECOND)::TIMESTAMP AS chunk_start
FROM {service_records}
WHERE published_at <= TIMESTAMP '2026-12-15'
  AND created_at > TIMESTAMP '2025-10-01' AND created_at <= TIMESTAMP '2026-12-15'
