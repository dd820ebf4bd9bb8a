SELECT complaint_id, agency, complaint_type, seconds AS duration_seconds,
       if(seconds < 0, 'negative', 'too_long') AS reason
FROM {measured_tickets}
WHERE seconds < 0 OR seconds > 157788000
