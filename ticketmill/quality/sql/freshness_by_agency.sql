SELECT grouping(agency) = 1 AS is_total, agency, count(*) AS total_rows, max(_ingested_at) AS latest_ingested_at,
       max(created_at) AS latest_created_at,
       latest_ingested_at IS NULL OR latest_ingested_at < TIMESTAMP '2026-12-15' - INTERVAL 168 HOUR AS is_stale
FROM stored_tickets
GROUP BY ROLLUP (agency)
