SELECT date, temperature_2m_max, temperature_2m_min, temperature_2m_mean
FROM {weather_site_scan} JOIN weather_requests USING (request_id, latitude, longitude)
WHERE latitude = 40.7128 AND longitude = -74.006 AND start_date = DATE '2025-10-01'
QUALIFY rank() OVER (ORDER BY requested_at DESC, request_id DESC) = 1
