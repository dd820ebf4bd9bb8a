SELECT *
FROM {agency_performance}
WHERE closed_count >= 10
  AND month = (SELECT date_trunc('month', max(closed_at)) FROM stored_tickets WHERE closed_at < TIMESTAMP '2026-12-01')
