SELECT agency, complaint_type, count(*) AS open_count, median(age_hours) AS median_open_age_hours
FROM {measured_tickets}
WHERE closed_at IS NULL
GROUP BY ALL
