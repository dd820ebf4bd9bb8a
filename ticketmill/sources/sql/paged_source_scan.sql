SELECT row_id, unique_key, created_at, chunk_start,
       row_number() OVER (PARTITION BY chunk_start ORDER BY created_at, row_id) - 1 AS row_offset,
       (row_offset // 50000)::INTEGER AS page_no
FROM {backfill_records}
