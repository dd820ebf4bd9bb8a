SELECT date,
       CASE WHEN old.date IS NULL THEN 'added' WHEN new.date IS NULL THEN 'dropped' ELSE 'revised' END AS change_type,
       old.temperature_2m_mean AS mean_before, new.temperature_2m_mean AS mean_after
FROM stored_weather AS old FULL JOIN {weather_refresh} AS new USING (date)
WHERE old IS DISTINCT FROM new
