SELECT complaint_id, created_at, borough, incident_address, temperature_2m_min, closed_at IS NULL AS still_open
FROM {heating_tickets} JOIN stored_weather USING (date)
WHERE temperature_2m_min < 0 AND coalesce(closed_at, TIMESTAMP '2026-12-15') > created_at + INTERVAL 24 HOUR
