WITH classified AS (
    SELECT agency, complaint_type, try_cast(regexp_extract(raw.due_date, {time_pattern}) AS TIMESTAMP) AS due_at,
           CASE WHEN seconds < 0 OR seconds > 157788000 THEN 'invalid'
                WHEN closed_at <= due_at THEN 'on_time'
                WHEN closed_at > due_at THEN 'late'
                WHEN due_at < TIMESTAMP '2026-12-15' THEN 'overdue'
                ELSE 'pending' END AS class
    FROM {current_tickets}
)
SELECT agency, complaint_type, count(*) FILTER (class = 'invalid') AS invalid_count,
       count(*) FILTER (class = 'on_time') AS on_time_count, count(*) FILTER (class = 'late') AS late_count,
       count(*) FILTER (class = 'overdue') AS overdue_count, count(*) FILTER (class = 'pending') AS pending_count,
       on_time_count / nullif(on_time_count + late_count + overdue_count, 0) AS on_time_share
FROM classified
WHERE due_at IS NOT NULL
GROUP BY agency, complaint_type
