SELECT * EXCLUDE (seconds, centihours, age_hours),
       seconds IS NULL OR centihours IS NOT NULL AS _duration_valid,
       (centihours * 0.01)::DECIMAL(10, 2) AS response_time_hours
FROM {measured_tickets}
