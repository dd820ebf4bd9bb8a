SELECT intake_channel, date_trunc('month', created_at)::TIMESTAMP AS month, count(*) AS complaint_count
FROM stored_tickets
GROUP BY ALL
