WITH earlier AS (SELECT * FROM stored_tickets WHERE _ingested_at < TIMESTAMP '2026-06-01'), publishes AS (
    SELECT *, 1 AS publish_no FROM (WITH stored_tickets AS (FROM earlier) SELECT * FROM {agency_performance})
    UNION ALL
    SELECT *, 2 FROM {agency_performance}
)
SELECT * EXCLUDE (p90_response_hours)
FROM publishes
QUALIFY publish_no = max(publish_no) OVER (PARTITION BY agency, complaint_type, month)
