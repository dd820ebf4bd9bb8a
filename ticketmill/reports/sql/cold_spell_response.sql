WITH cold AS (SELECT date, temperature_2m_mean FROM stored_weather WHERE temperature_2m_mean < 0), days AS (
    SELECT *,
           (SELECT min(date) FROM cold WHERE date >= day.date AND date + 1 NOT IN (SELECT date FROM cold)) AS last_date
    FROM cold AS day
), demand AS (
    SELECT date, temperature_2m_mean, last_date, count(complaint_id) AS filed,
           count(complaint_id) FILTER (closed_at IS NULL OR closed_at::DATE > last_date) AS unresolved
    FROM days LEFT JOIN {heating_tickets} USING (date)
    GROUP BY date, temperature_2m_mean, last_date
)
SELECT min(date) AS first_date, last_date, count(*)::INTEGER AS day_count, min(temperature_2m_mean) AS lowest_mean,
       sum(filed)::BIGINT AS complaint_count, max(filed) AS peak_count, sum(unresolved)::BIGINT AS unresolved_count
FROM demand
GROUP BY last_date
HAVING count(*) >= 3
