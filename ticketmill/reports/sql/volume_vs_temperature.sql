SELECT date, (row_number() OVER (ORDER BY date))::INTEGER AS day_no, temperature_2m_mean, complaint_count
FROM {weather_daily_volume}
