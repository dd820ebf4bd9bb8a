SELECT intake_channel, isodow(created_at)::INTEGER AS weekday, hour(created_at)::INTEGER AS hour,
       count(*) AS ticket_count, count(*) / sum(count(*)) OVER (PARTITION BY intake_channel) AS channel_share
FROM stored_tickets
WHERE created_at IS NOT NULL
GROUP BY 1, 2, 3
