WITH history AS {ticket_version_history}
SELECT a.agency AS from_agency, a.status AS from_status, b.agency AS to_agency, b.status AS to_status,
       count(*) AS move_count, count(DISTINCT a.complaint_id) AS ticket_count,
       avg(date_diff('second', a.valid_from, b.valid_from) / 3600) AS mean_wait_hours
FROM history AS a JOIN history AS b ON a.complaint_id = b.complaint_id AND b.version_no = a.version_no + 1
WHERE a.agency IS DISTINCT FROM b.agency OR a.status IS DISTINCT FROM b.status
GROUP BY ALL
