SELECT complaint_id, closed_at, if(closed_at IS NULL, coalesce(status, 'Open'), 'Closed') AS status
FROM stored_tickets
