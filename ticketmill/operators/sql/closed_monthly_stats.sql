SELECT agency, complaint_type, date_trunc('month', closed_at)::TIMESTAMP AS month, count(*) AS closed_count,
       ceil(median(centihours)) / 100 AS median_response_time_hours,
       quantile_disc(centihours, 0.9) / 100 AS p90_response_hours
FROM {measured_tickets}
WHERE closed_at IS NOT NULL
GROUP BY ALL
