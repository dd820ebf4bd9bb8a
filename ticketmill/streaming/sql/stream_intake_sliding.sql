SELECT time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(hours_back) AS window_start,
       window_start + INTERVAL 24 HOUR AS window_end, borough, count(*) AS ticket_count,
       count(*) FILTER (complaint_type = 'HEAT/HOT WATER') AS heating_count
FROM stored_tickets, unnest([0, 6, 12, 18]) AS offsets(hours_back)
WHERE created_at IS NOT NULL
GROUP BY window_start, borough
