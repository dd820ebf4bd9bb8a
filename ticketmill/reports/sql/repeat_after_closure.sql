WITH matched AS (
    SELECT t.complaint_id, incident_address, complaint_type, t.created_at,
           max(struct_pack(p.closed_at, p.complaint_id, p.agency)) AS previous
    FROM stored_tickets AS t JOIN stored_tickets AS p USING (incident_address, complaint_type)
    WHERE p.created_at < t.created_at AND p.closed_at >= p.created_at
      AND t.created_at BETWEEN p.closed_at AND p.closed_at + INTERVAL 720 HOUR
    GROUP BY ALL
)
SELECT * EXCLUDE (previous), previous.complaint_id AS previous_id, previous.closed_at AS previous_closed_at,
       previous.agency AS previous_agency
FROM matched
