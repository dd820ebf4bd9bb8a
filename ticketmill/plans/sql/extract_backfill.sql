SELECT unique_key, DATE '2026-12-15' AS ingest_date, created_date, closed_date, complaint_type,
       resolution_description, max(created_at) OVER () AS new_cursor
FROM {backfill_records}
