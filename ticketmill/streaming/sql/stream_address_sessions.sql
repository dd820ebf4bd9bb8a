WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER matter + INTERVAL 6 HOUR AS after_pause
    FROM stored_tickets
    WHERE incident_address IS NOT NULL AND complaint_type IS NOT NULL AND created_at IS NOT NULL
    WINDOW matter AS (PARTITION BY incident_address, complaint_type ORDER BY created_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY incident_address, complaint_type ORDER BY created_at)
                  AS session_no
    FROM marked
)
SELECT incident_address, complaint_type, min(created_at) AS first_at, max(created_at) AS last_at,
       count(*) AS ticket_count, min(complaint_id) AS min_id
FROM numbered
GROUP BY incident_address, complaint_type, session_no
