WITH RECURSIVE tickets AS (
    SELECT complaint_id, complaint_type, created_at, incident_address,
           nullif(regexp_extract(raw.bbl, '^[0-9]+$'), '') AS lot
    FROM {current_tickets}
), places AS (
    SELECT * FROM tickets UNPIVOT (place FOR kind IN (incident_address, lot))
), links AS MATERIALIZED (
    SELECT DISTINCT a.complaint_id, b.complaint_id AS linked_id
    FROM places AS a JOIN places AS b USING (complaint_type, kind, place)
    WHERE b.created_at BETWEEN a.created_at - INTERVAL 24 HOUR AND a.created_at + INTERVAL 24 HOUR
), labels(complaint_id, incident_id) USING KEY (complaint_id) AS (
    SELECT complaint_id, complaint_id FROM tickets
    UNION ALL
    SELECT linked_id, min(changed.incident_id)
    FROM labels AS changed JOIN links USING (complaint_id)
    JOIN recurring.labels AS known ON known.complaint_id = linked_id AND changed.incident_id < known.incident_id
    GROUP BY linked_id
)
SELECT *, count(*) OVER (PARTITION BY incident_id) AS incident_size FROM labels
