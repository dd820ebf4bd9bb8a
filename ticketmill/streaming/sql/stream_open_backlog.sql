SELECT agency, complaint_type, count(*) AS open_count, min(created_at) AS oldest_created_at
FROM {current_tickets}
WHERE closed_at IS NULL
GROUP BY ALL
