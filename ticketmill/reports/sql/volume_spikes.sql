WITH counts AS (
    SELECT complaint_type, created_at::DATE AS date, count(*) AS ticket_count
    FROM stored_tickets
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT today.*, coalesce(sum(before.ticket_count), 0) / 28 AS baseline
FROM counts AS today
LEFT JOIN counts AS before
    ON before.complaint_type IS NOT DISTINCT FROM today.complaint_type AND today.date - before.date BETWEEN 1 AND 28
WHERE today.ticket_count >= 3 AND today.date >= (SELECT min(date) + 28 FROM counts)
GROUP BY ALL
HAVING today.ticket_count * 28 > coalesce(sum(before.ticket_count), 0) * 3
