WITH stored_tickets AS (SELECT * FROM {winning_versions} WHERE complaint_id IS NOT NULL)
SELECT * EXCLUDE (p90_response_hours) FROM {agency_performance}
