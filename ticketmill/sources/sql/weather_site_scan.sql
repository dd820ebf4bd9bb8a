WITH deciding AS (
    SELECT request_id, min(attempt) AS attempt
    FROM weather_replies
    WHERE attempt BETWEEN 1 AND 4 AND http_status NOT IN (429, 500, 502, 503, 504)
    GROUP BY request_id
), positions AS (
    SELECT request_id, date, latitude, longitude, day_index,
           max(reading) FILTER (variable_name = 'temperature_2m_max') AS temperature_2m_max,
           max(reading) FILTER (variable_name = 'temperature_2m_min') AS temperature_2m_min,
           max(reading) FILTER (variable_name = 'temperature_2m_mean') AS temperature_2m_mean
    FROM weather_requests JOIN deciding USING (request_id) JOIN {weather_entries} USING (request_id, attempt)
    WHERE date BETWEEN start_date AND least(end_date, requested_at::DATE)
    GROUP BY ALL
)
SELECT * EXCLUDE (day_index) FROM positions QUALIFY day_index = max(day_index) OVER (PARTITION BY request_id, date)
