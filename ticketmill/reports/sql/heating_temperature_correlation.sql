WITH pairs AS (
    SELECT day.date - earlier.date AS lag_days, complaint_count, earlier.temperature_2m_mean AS mean
    FROM {weather_daily_volume} AS day, stored_weather AS earlier
    WHERE earlier.temperature_2m_mean IS NOT NULL
)
SELECT lag_days::INTEGER AS lag_days, count(mean) AS day_count,
       CASE WHEN count(DISTINCT mean) > 1 AND count(DISTINCT complaint_count) > 1
            THEN corr(complaint_count, mean) END AS correlation
FROM range(8) AS lags(lag_days) LEFT JOIN pairs USING (lag_days)
GROUP BY lag_days
