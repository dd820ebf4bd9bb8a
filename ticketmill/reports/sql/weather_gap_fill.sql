WITH days AS (
    SELECT date, temperature_2m_mean AS stored_mean
    FROM (SELECT range::DATE AS date FROM range(DATE '2025-10-01', DATE '2026-12-15', INTERVAL 1 DAY))
    LEFT JOIN stored_weather USING (date)
), readings AS (
    SELECT *, 2 * 6371 * asin(sqrt(sin(radians(latitude - 40.7128) / 2) ^ 2
        + cos(radians(40.7128)) * cos(radians(latitude)) * sin(radians(longitude + 74.006) / 2) ^ 2)) AS distance_km
    FROM {weather_site_scan} JOIN weather_requests USING (request_id, latitude, longitude)
    WHERE temperature_2m_mean IS NOT NULL
)
SELECT days.date, coalesce(stored_mean, temperature_2m_mean) AS temperature_2m_mean, request_id, distance_km
FROM days LEFT JOIN readings ON readings.date = days.date AND stored_mean IS NULL
QUALIFY row_number() OVER (PARTITION BY days.date ORDER BY distance_km, requested_at DESC, request_id DESC) = 1
