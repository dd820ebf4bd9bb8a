WITH readings AS (
    SELECT * FROM {weather_site_scan} JOIN weather_requests USING (request_id, latitude, longitude)
    WHERE temperature_2m_mean IS NOT NULL
)
SELECT complaint_id, created_at::DATE AS date, request_id,
       2 * 6371 * asin(sqrt(sin(radians(r.latitude - t.latitude) / 2) ^ 2
           + cos(radians(t.latitude)) * cos(radians(r.latitude)) * sin(radians(r.longitude - t.longitude) / 2) ^ 2))
           AS distance_km,
       temperature_2m_mean
FROM {located_tickets} AS t LEFT JOIN readings AS r ON r.date = created_at::DATE
WHERE complaint_type = 'HEAT/HOT WATER' AND created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY distance_km, requested_at DESC, request_id DESC) = 1
