SELECT borough, complaint_type, count(closed_at) AS closed_count,
       ceil(median(centihours)) / 100 AS median_response_time_hours,
       quantile_disc(centihours, 0.9) / 100 AS p90_response_hours,
       count(*) FILTER (closed_at IS NULL) AS open_count,
       median(age_hours) FILTER (closed_at IS NULL) AS median_open_age_hours
FROM {measured_tickets}
GROUP BY ALL
