SELECT (floor(temperature_2m_mean / 5) * 5)::INTEGER AS band_from, count(DISTINCT date) AS day_count,
       count(complaint_id) AS complaint_count, complaint_count / day_count AS per_day,
       ceil(median(centihours)) / 100 AS median_hours
FROM stored_weather LEFT JOIN {heating_tickets} USING (date)
WHERE temperature_2m_mean IS NOT NULL
GROUP BY band_from
