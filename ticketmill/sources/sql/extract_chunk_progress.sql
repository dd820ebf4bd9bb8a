SELECT chunk_start, count(row_id) AS record_count, ceil(count(row_id) / 50000)::BIGINT AS page_count,
       (sum(count(row_id)) OVER (ORDER BY chunk_start))::BIGINT AS running_total,
       max(max(created_at)) OVER (ORDER BY chunk_start) AS cursor_after
FROM range(TIMESTAMP '2025-10-01', TIMESTAMP '2026-12-15', INTERVAL 1 DAY) AS days(chunk_start)
LEFT JOIN {backfill_records} USING (chunk_start)
GROUP BY chunk_start
