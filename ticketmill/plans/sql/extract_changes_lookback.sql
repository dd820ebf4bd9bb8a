SELECT unique_key, created_date, closed_date, modified_at,
       created_at IS NULL OR created_at <= TIMESTAMP '2026-06-01' AS behind_cursor,
       greatest(TIMESTAMP '2026-06-01', max(modified_at) OVER ()) AS new_cursor
FROM {service_records}
WHERE modified_at > TIMESTAMP '2026-06-01' - INTERVAL 72 HOUR AND modified_at <= TIMESTAMP '2026-12-15'
