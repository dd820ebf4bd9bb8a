WITH refreshed AS {weather_refresh}
SELECT * FROM (WITH stored_weather AS (FROM refreshed) SELECT * FROM {weather_daily_volume})
