SELECT agency, complaint_type, date_trunc('month', created_at)::TIMESTAMP AS month, count(*) AS timed_count,
       count(*) FILTER (seconds <= 60) AS instant_count, instant_count / timed_count AS instant_share,
       count(DISTINCT borough) FILTER (seconds <= 60) AS borough_count
FROM {measured_tickets}
WHERE centihours IS NOT NULL
GROUP BY agency, complaint_type, month
HAVING instant_count > 0
