SELECT agency,
       CASE WHEN age_hours IS NULL THEN 'unknown' WHEN age_hours < 168 THEN 'week' WHEN age_hours < 720 THEN 'month'
            WHEN age_hours < 2160 THEN 'quarter' ELSE 'older' END AS age_band,
       count(*) AS open_count, count(*) / sum(count(*)) OVER (PARTITION BY agency) AS agency_share,
       first(complaint_id ORDER BY created_at, complaint_id) AS oldest_id
FROM {measured_tickets}
WHERE closed_at IS NULL
GROUP BY agency, age_band
