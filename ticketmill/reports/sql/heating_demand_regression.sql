WITH heating AS {heating_tickets}, points AS (
    SELECT b.borough, w.date, greatest(18 - temperature_2m_mean, 0) AS x, count(complaint_id) AS y
    FROM (SELECT DISTINCT borough FROM heating) AS b
    LEFT JOIN stored_weather AS w ON temperature_2m_mean IS NOT NULL
    LEFT JOIN heating AS t ON t.borough IS NOT DISTINCT FROM b.borough AND t.date = w.date
    GROUP BY ALL
)
SELECT borough, count(date) AS day_count,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY borough
